"""Pipeline that turns raw documents into a tokenized training mix.

The stages filter toxic documents, remove near-duplicates, redact PII, resample sources to their
target weights, and tokenize the result. Each stage is materialized as Parquet in the shared
checkpoint directory before the next one reads it, so losing an executor only requires recomputing
part of one stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revload.llm import jaccard_join, mixing, pieces, pii, toxicity
from revload.llm.cli import run_job
from revload.llm.corpus import read_table, get_tokenizer_path
from revload.llm.queries import PIECE_MODEL, MIX_CONFIG, train_toxicity_model
from revload.sources.scratch import frees_intermediates, materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.3, using a model trained on ``labels`` in ``sf_dir``.

    Null and empty texts are kept, long texts are scored without truncation, and duplicate rows
    are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by Jaccard similarity >= 0.8 on 5-word shingles.

    Repeated ids are deduplicated. Rows with a null id or no words never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for changed texts.

    No rows are dropped. Texts without PII, including null and empty ones, are unchanged.
    """
    return pii.redact(docs, pii.fit(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights, with up to three copies per row.

    Rows with no words add nothing to the mix and are dropped. Ties are broken deterministically.
    """
    return mixing.mix(docs, MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, token count and round-trip check result.

    No rows are dropped. Null and empty texts produce no token ids.
    """
    return pieces.encode_and_verify(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


# Every stage passes extra columns through and returns empty output for empty input.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's ``documents``, retaining at most two outputs at a time."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = _run_and_materialize(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


@frees_intermediates
def _run_and_materialize(
    stage: Callable, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize(stage(spark, docs, sf_dir))


if __name__ == "__main__":
    run_job(run)
