"""Queries that run each operator with production settings on a corpus directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revload.llm import (
    jaccard_join,
    language_model,
    licences,
    mixing,
    neighbours,
    pieces,
    pii,
    spotsigs,
    toxicity,
)
from revload.llm.corpus import in_fold, read_table, get_tokenizer_path
from revload.llm.pii_labelers import BASE_KINDS
from revload.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUERY_STRIDE = 100
MIX_CONFIG = mixing.MixConfig(
    mixing.repeating_weights(1, 2, 3), budget_share=1.0, epochs=3
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and hits, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted", "hits"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out quarter of the labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit(docs, labels.filter(~in_fold(2, 4)))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode_and_verify(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spot signatures in the input format of :func:`spotsigs.classes`."""
    fingerprinted = spotsigs.fingerprint(read_table(spark, data_dir, "documents"))
    return fingerprinted.select("doc_id", "signatures")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, training=~in_fold(2, 7))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with base-kind counts and digest."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    docs = read_table(spark, data_dir, "documents")
    return pii.find(docs, pii.fit(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation for a data mix with a corpus-sized budget."""
    return mixing.allocate_budget(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence texts and notices, and their most restrictive category."""
    scanned = licences.scan(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licences", "category", "matches")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every 100th embedding, searching all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )
