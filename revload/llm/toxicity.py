"""Lexicon-based toxicity scoring with fuzzy matching and context-weighted hits.

The lexicon is learned in Spark from word counts over labelled documents. It holds terms and stems
that indicate toxic text, plus an allowlist of benign words with similar spellings. The lexicon is
broadcast, a Levenshtein automaton finds the hits, and a logistic model scores each document on them.
"""

import math
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.llm.corpus import bounded_sample, integers, let, sanitize_text
from revload.llm.lexicon import HITS_SCHEMA, WORD_PATTERN, Lexicon, Term
from revload.llm.logistic import fit_logistic, probability
from revload.llm.workers import make_batch_udf
from revload.sources.scratch import frees_intermediates, materialize

THRESHOLD = 0.3

# The intercept, followed by the weights for exact hits, fuzzy hits, density and length.
PRIOR_COEFFICIENTS = (-4.0, 4.0, 4.0, 1.0, 0.0)

TERM_LENGTH_RANGE = (3, 30)
MIN_STEM_LENGTH = 4
BRANCHES_PER_STEM = 3

# Prior log odds that a word is a toxic term, and the assumed fraction of a term's uses in toxic texts.
TERM_LOG_ODDS = -9.0
TERM_PURITY = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the coefficients used to score its hits. The defaults work without training."""

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


@frees_intermediates
def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    sample_size: int = 50_000,
    max_terms: int = 5_000,
    max_harmless: int = 200_000,
) -> ToxicityModel:
    """Fit a model on docs (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``).

    Training extends the ``seed`` lexicon using at most ``sample_size`` labelled documents.
    ``max_terms`` and ``max_harmless`` limit the size of the lexicon, which is broadcast. The
    coefficients are fitted on a 25% holdout with a lexicon learned from the rest of the sample, so
    that the hits are representative of unseen text.

    Null labels and ids are skipped. Each document counts once and is toxic if any of its labels is.
    With no labels, returns the seed lexicon with the prior coefficients.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = F.broadcast(materialize(bounded_sample(doc_labels, "doc_id", sample_size)))
    examples = materialize(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sample, "doc_id")
        .distinct()
        .select(
            "text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("spared")
        )
    )
    usage_counts = materialize(_count_word_usage(examples))

    train_lexicon = _learn_lexicon(
        usage_counts.filter(~F.col("spared")), seed, max_terms, max_harmless
    )
    matches = _find_lexicon_hits(docs, train_lexicon).alias("found")
    holdout = examples.filter("spared").select("toxic", matches)
    rows = sorted(holdout.select("toxic", *_features(F.col("found"))).collect())
    holdout_matrix = np.array(rows, float).reshape(len(rows), len(PRIOR_COEFFICIENTS))
    coefficients = fit_logistic(
        holdout_matrix[:, 1:],
        holdout_matrix[:, 0],
        np.ones(len(rows)),
        np.array(PRIOR_COEFFICIENTS),
        pull=1.0,
    )
    lexicon = _learn_lexicon(usage_counts, seed, max_terms, max_harmless)
    return ToxicityModel(lexicon, tuple(coefficients.tolist()))


def score(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``hits`` columns.

    The score depends only on ``text``, which is not truncated. Each hit has ``start`` and ``end``
    offsets in code points, its ``term``, ``edits`` and ``weight``, a ``quoted`` flag and a
    ``context`` score. Null and empty texts have no hits and are scored like any text without hits.
    Existing columns with these three names are replaced; all other columns and all rows, including
    duplicates, are preserved. Empty input gives empty output.
    """
    matches = _find_lexicon_hits(docs, model.lexicon)
    toxicity_score = _toxicity_probability(matches, model)
    return docs.withColumns(
        {
            "score": toxicity_score,
            "predicted": (toxicity_score >= threshold).cast("int"),
            "hits": matches.hits,
        }
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out the rows that :func:`score` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(
        _toxicity_probability(_find_lexicon_hits(docs, model.lexicon), model)
        < threshold
    )


def _find_lexicon_hits(docs: DataFrame, lexicon: Lexicon) -> Column:
    return make_batch_udf(docs.sparkSession, lexicon.hits, HITS_SCHEMA)(sanitize_text())


def _toxicity_probability(matches: Column, model: ToxicityModel) -> Column:
    return let(
        matches,
        lambda doc_matches: probability(_features(doc_matches), model.coefficients),
    )


def _features(matches: Column) -> list[Column]:
    def sum_hit_weights(hits: Column) -> Column:
        return F.aggregate(
            hits, F.lit(0.0), lambda acc, hit: acc + hit.weight * hit.context
        )

    exact_weight = sum_hit_weights(F.filter(matches.hits, lambda hit: hit.edits == 0))
    fuzzy_weight = sum_hit_weights(F.filter(matches.hits, lambda hit: hit.edits > 0))
    density = F.sqrt((exact_weight + fuzzy_weight) / (matches.n_words + 1))
    return [
        F.log1p(exact_weight),
        F.log1p(fuzzy_weight),
        density,
        F.log1p(matches.n_words / 1000),
    ]


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Count each word's occurrences in ``clean`` texts and its distinct contexts in ``toxic`` texts.

    A context is the previous and next word. Counting distinct contexts prevents duplicates of one
    toxic text from making all of its words look toxic.
    """

    def add_context_hashes(words: Column) -> Column:
        def build_occurrence(word: Column, i: Column) -> Column:
            context_hash = F.when(
                F.col("toxic"), F.xxhash64(F.get(words, i - 1), F.get(words, i + 1))
            )
            return F.struct(word.alias("word"), context_hash.alias("around"))

        return F.transform(words, build_occurrence)

    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    return (
        examples.select("spared", F.inline(let(words, add_context_hashes)))
        .groupBy("spared", "word", "around")
        .count()
        .groupBy("spared", "word")
        .agg(
            F.count("around").alias("toxic"),
            F.sum(F.when(F.col("around").isNull(), F.col("count")).otherwise(0)).alias(
                "clean"
            ),
        )
    )


def _learn_lexicon(
    usage_counts: DataFrame, seed: Lexicon, max_terms: int, max_harmless: int
) -> Lexicon:
    toxic_total, clean_total = (
        total or 0 for total in usage_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    word_counts = materialize(
        usage_counts.filter(F.length("word").between(*TERM_LENGTH_RANGE))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    learned_terms = (
        _select_discriminative_terms(word_counts, base_rate, max_terms)
        if toxic_total and base_rate < TERM_PURITY
        else []
    )
    return _allowlist_near_matches(
        word_counts, replace(seed, terms=(*seed.terms, *learned_terms)), max_harmless
    )


def _select_discriminative_terms(
    word_counts: DataFrame, base_rate: float, max_terms: int
) -> list[Term]:
    """Select words and stems whose toxic rate is more likely ``TERM_PURITY`` than ``base_rate``.

    A stem's toxic count excludes its most frequent next letter; otherwise every prefix of a term
    would qualify as a stem.
    """
    next_char = F.substr("word", F.col("end") + 1, F.lit(1))
    stems = (
        word_counts.withColumn(
            "end", F.explode(integers(F.lit(MIN_STEM_LENGTH), F.length("word") + 1))
        )
        .groupBy(F.left("word", "end").alias("stem"), next_char)
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .groupBy(F.col("stem").alias("word"))
        .agg(
            (F.sum("toxic") - F.max("toxic")).alias("toxic"),
            F.sum("clean").alias("clean"),
            (F.count_if(F.col("toxic") > 0) >= BRANCHES_PER_STEM).alias("is_stem"),
        )
        .filter("is_stem")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    log_odds = (
        TERM_LOG_ODDS
        + toxic_count * math.log(TERM_PURITY / base_rate)
        + clean_count * math.log((1 - TERM_PURITY) / (1 - base_rate))
    )
    weight = (toxic_count / (toxic_count + clean_count)) ** 2 / (1 + F.exp(-log_odds))
    top_terms = (
        word_counts.withColumn("is_stem", F.lit(False))
        .unionByName(stems)
        .filter((log_odds > 0) & (toxic_count > 2 * clean_count))
        .orderBy(log_odds.desc(), "word", "is_stem")
        .limit(max_terms)
        .select("word", weight, "is_stem")
    )
    return [
        Term(word, weight, 0.8 * weight, is_stem)
        for word, weight, is_stem in top_terms.collect()
    ]


def _allowlist_near_matches(
    word_counts: DataFrame, lexicon: Lexicon, max_harmless: int
) -> Lexicon:
    """Allowlist words from clean texts that would otherwise match as misspelled terms.

    The more of a term's near matches occur only once, the more are likely still unseen, so the
    term's fuzzy matches are down-weighted accordingly. Near matches with a different first letter
    only lower the weight of matches that also differ in the first letter.
    """
    benign_words = word_counts.filter(
        F.col("clean") > F.col("toxic")
    ).withColumnRenamed("word", "text")
    near_matches = (
        benign_words.select(
            "text", "clean", F.inline(_find_lexicon_hits(benign_words, lexicon).hits)
        )
        .filter(F.col("edits") > 0)
        .select("text", "clean", "term")
        .orderBy(F.desc("clean"), "text")
        .limit(max_harmless)
        .collect()
    )
    singleton_counts = Counter(
        (row.term, lexicon.begin_alike(row.text, row.term))
        for row in near_matches
        if row.clean == 1
    )
    terms = [
        term._replace(
            misspelt_weight=term.misspelt_weight
            / (1 + singleton_counts[term.spelling, True]),
            first_letter_share=term.first_letter_share
            / (1 + singleton_counts[term.spelling, False]),
        )
        for term in lexicon.terms
    ]
    allowlist = lexicon.harmless | {row.text for row in near_matches}
    return replace(lexicon, terms=tuple(terms), harmless=allowlist)
