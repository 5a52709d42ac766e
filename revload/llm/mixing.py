"""Mix sources to target weights using weighted fair queueing.

Each source is a shuffled queue of documents, repeated for several epochs. A document's virtual
finish time is its queue's cumulative word count, including the document itself, divided by the
source's target. All queues are range-sorted by finish time and truncated at the budget, so every
contiguous slice of the mix contains the sources in their target proportions.

Cumulative sums are computed over range partitions, so a source of any size is spread across tasks,
and the source list is never collected to the driver. Texts are read to count their words, and only
:func:`mix` sends them through a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.llm.corpus import WORD_PATTERN, sanitize_text
from revload.operators.joins import lookup_join
from revload.operators.ranking import with_cumulative_sums
from revload.sources.scratch import materialize

WeightFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` computes a source's weight from its name and 1-based rank (code point order, nulls
    last); null and negative weights are treated as 0. The budget is ``budget_share`` times the
    corpus word count, split across sources by weight. Each target is capped at ``epochs`` times the
    source's size, and any excess is redistributed to the other sources. ``seed`` determines the
    document order within each source.
    """

    weights: WeightFunction
    budget_share: float = 1.0
    epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.epochs < 1 or self.budget_share < 0:
            raise ValueError(
                "a mix needs at least one epoch and a budget that is not negative"
            )


def named_weights(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    weight_map = F.create_map(
        *(F.lit(part) for item in weights.items() for part in item)
    )
    return lambda source, rank: F.coalesce(
        weight_map.cast("map<string,double>")[source], F.lit(default)
    )


def repeating_weights(*weights: float) -> WeightFunction:
    return lambda source, rank: F.lit(list(weights))[
        ((rank - 1) % len(weights)).cast("int")
    ]


def allocate_budget(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget across rows of (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken``
    (allocated words), ``source`` and ``copies``. Documents are never split, so a source can miss
    its target by about one document; the total never exceeds the budget. The result depends only
    on the rows and the seed: ties in finish time go to the earlier source.

    Null and empty texts have size 0 and are not selected. A null source is treated as its own
    source, and rows with null or duplicate ids are treated as ordinary documents. Other columns
    are ignored. Empty input gives an empty result.
    """
    return (
        _build_schedule(docs, config)
        .groupBy("place", "key", "size", "source_size", "target")
        .agg(F.count_if("served").alias("copies"))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "key.source",
            "copies",
        )
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs`` in mix order, repeated as allocated by :func:`allocate_budget`.

    All columns are kept. Among rows with the same id, source and text, one is used for all copies.
    """
    selected = _build_schedule(docs, config).filter("served").select("key", "position")
    unique_docs = docs.select(
        _document_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_docs.join(selected, "key").orderBy("position").select("row.*")


def _document_key() -> Column:
    """Build the join key for a document.

    All fields are nullable to match the materialized schema. Otherwise the join would cast the key
    and trigger another shuffle.
    """
    content_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("source", "doc_id", content_hash.alias("content"))


def _build_schedule(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document and epoch, with its mix ``position`` and a ``served`` flag."""
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        "source", _document_key().alias("key"), word_count.alias("size")
    )
    queue_order = [
        F.asc_nulls_last("source"),
        F.xxhash64(F.lit(config.seed), "key"),
        F.col("key"),
    ]
    queues = with_cumulative_sums(doc_sizes, queue_order, ["size"])
    sources, budget = _compute_source_targets(queues, config)

    words_in_epoch = F.col("cumulative_size") - F.col("words_before")
    cumulative_words = F.col("epoch") * F.col("source_size") + words_in_epoch
    candidates = (
        lookup_join(queues, sources, ["source"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(config.epochs - 1))))
        .withColumns(
            {
                "finish": F.try_divide(cumulative_words, "target"),
                "place": F.col("position"),
            }
        )
        .select("finish", "place", "epoch", "key", "size", "source_size", "target")
    )
    mix_order = [F.asc_nulls_last("finish"), F.col("place"), F.col("epoch")]
    is_selected = (
        (F.col("cumulative_size") <= budget)
        & (F.col("size") > 0)
        & (F.col("target") > 0)
    )
    return with_cumulative_sums(candidates, mix_order, ["size"]).withColumn(
        "served", is_selected
    )


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's size, target and starting word offset, along with the total budget."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = config.weights(F.col("source"), F.col("position")).cast("double")
    sources = materialize(
        with_cumulative_sums(
            totals, [F.asc_nulls_last("source")], ["source_size"]
        ).select(
            "source",
            "source_size",
            (F.col("cumulative_source_size") - F.col("source_size")).alias(
                "words_before"
            ),
            F.greatest(weight, F.lit(0.0)).alias("weight"),
        )
    )
    cap = (config.epochs * F.col("source_size")).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        budget = config.budget_share * (total_words or 0)
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_scale <= scale:
            return (
                sources.withColumn("target", F.least(cap, F.col("weight") * scale)),
                budget,
            )
        scale = next_scale
