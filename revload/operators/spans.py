"""Interval operators for spans of days or months that avoid pairwise self-joins.

A span is a row with inclusive integer bounds ``first`` and ``last``, where ``first <= last``.
Every operator first aggregates a key's spans by shared boundary, so the size of a window partition
is bounded by the length of the calendar, regardless of how many spans the key has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.operators.joins import salted_join
from revload.operators.stacking import union_all

# Sentinel ``last`` for open-ended spans: later than any date, and adding one does not overflow.
OPEN_END = 2**31 - 2

LOOKUP_PERIODS = 24


def boundary_deltas(
    spans_df: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    """Emit two deltas per span: its measures at ``first`` and their negation at ``last + 1``."""
    start_delta = F.struct(F.col("first").alias("at"), *measures)
    end_delta = F.struct(
        (F.col("last") + 1).alias("at"), *[(-F.col(m)).alias(m) for m in measures]
    )
    return spans_df.select(*keys, F.inline(F.array(start_delta, end_delta)))


def sum_active_spans(
    spans_df: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    """Split each key's covered time into disjoint segments with a constant set of active spans.

    Each segment has the count of active ``spans`` and the sums of their measures. Measures must be
    non-null.
    """
    measures = ["spans", *measures]
    deltas_df = (
        boundary_deltas(spans_df.withColumn("spans", F.lit(1)), keys, measures)
        .groupBy(*keys, "at")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )
    key_window = Window.partitionBy(*keys).orderBy("at")
    return deltas_df.select(
        *keys,
        F.col("at").alias("first"),
        (F.lead("at").over(key_window) - 1).alias("last"),
        *[F.sum(measure).over(key_window).alias(measure) for measure in measures],
    ).filter(F.col("spans") > 0)


def with_active_minimum(
    segments_df: DataFrame, spans_df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` of the active spans to the result of :func:`sum_active_spans`.

    A minimum cannot be reversed when a span ends, so a running total of deltas does not work.
    Instead, each span is split where the highest differing bit of its endpoints flips, as in an
    interval tree. One half is then a suffix of an aligned block of ``2 ** level`` points and the
    other a prefix of the next block, so a running minimum within each block gives the result. Each
    segment queries it once per level used by its key (at most 32). Values must be non-null.
    """
    first = _unsigned(F.col("first"))
    last = _unsigned(F.col("last"))
    position = F.col("at")
    span_levels_df = spans_df.withColumn(
        "level", F.length(F.bin(first.bitwiseXOR(last))) - 1
    )
    endpoints_df = (
        span_levels_df.withColumn("at", F.explode(F.array(first, last)))
        .groupBy(*keys, "level", "at")
        .agg(F.min(value_col).alias(value_col))
    )
    query_points_df = segments_df.join(
        span_levels_df.select(*keys, "level").distinct(), keys
    ).withColumn("at", first)

    block = F.call_function("shiftright", position, F.col("level"))
    scan_order = F.when(block % 2 == 0, position).otherwise(-position)
    block_window = Window.partitionBy(*keys, "level", block).orderBy(scan_order)
    return (
        union_all(endpoints_df, query_points_df)
        .repartition(*keys)
        .withColumn(value_col, F.min(value_col).over(block_window))
        .filter(F.col("first").isNotNull() & F.col(value_col).isNotNull())
        .groupBy(*segments_df.columns)
        .agg(F.min(value_col).alias(value_col))
    )


def overlap_counts(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each distinct span with ``overlaps``, the number of other same-key spans it overlaps.

    This is the number of spans that start on or before its end, minus those that end before its
    start, minus one for the span itself.
    """
    distinct_df = spans_df.groupBy(
        F.struct(*keys).alias("key"), "first", "last"
    ).count()
    span_count = F.col("count")
    zero = F.lit(0).cast("long")
    endpoints = F.array(
        F.struct(
            F.col("first").alias("at"), span_count.alias("starts"), zero.alias("ends")
        ),
        F.struct(
            F.col("last").alias("at"), zero.alias("starts"), span_count.alias("ends")
        ),
    )
    key_window = Window.partitionBy("key").orderBy("at")
    running_counts_df = (
        distinct_df.select("key", F.inline(endpoints))
        .groupBy("key", "at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .select(
            "key",
            "at",
            F.sum("starts").over(key_window).alias("started"),
            (F.sum("ends").over(key_window) - F.col("ends")).alias("over"),
        )
    )
    return (
        distinct_df.join(
            running_counts_df.select("key", F.col("at").alias("first"), "over"),
            ["key", "first"],
        )
        .join(
            running_counts_df.select("key", F.col("at").alias("last"), "started"),
            ["key", "last"],
        )
        .select(
            "key.*",
            "first",
            "last",
            (F.col("started") - F.col("over") - 1).alias("overlaps"),
        )
    )


def with_contiguous_run(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each span to its run of overlapping or adjacent spans (gaps and islands).

    ``run_first`` and ``run_last`` are the run's bounds. ``gap`` is the number of uncovered points
    since the key's previous run, or null for its first run.
    """
    key_window = Window.partitionBy(*keys).orderBy("first")
    previous_max_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.col("gap").isNull() | (F.col("gap") > 0)
    run_start = F.max(F.when(is_run_start, F.struct("first", "gap"))).over(key_window)
    runs_df = (
        spans_df.groupBy(*keys, "first")
        .agg(F.max("last").alias("last"))
        .withColumn("gap", F.col("first").cast("long") - previous_max_end - 1)
        .withColumn("opening", run_start)
        .select(
            *keys,
            "first",
            "last",
            F.col("opening.first").alias("run_first"),
            "opening.gap",
        )
        .withColumn(
            "run_last", F.max("last").over(Window.partitionBy(*keys, "run_first"))
        )
        .drop("last")
    )
    return salted_join(spans_df, runs_df, [*keys, "first"], "inner")


def join_covering_span(
    df: DataFrame,
    point_col: str,
    spans_df: DataFrame,
    keys: list[str],
    bucket_range: tuple[float, float],
) -> DataFrame:
    """Left join each row to the span containing its ``point_col``. A key's spans must be disjoint.

    ``bucket_range`` is the approximate range in which spans start and end. It is split into a fixed
    number of buckets, plus an overflow bucket on each side, and the bucket is added to the join
    key. This limits both comparisons per row and span replication, even with outlier dates.
    ``bucket_range`` affects performance only.
    """

    def assign_bucket(col_name: str) -> Column:
        return F.width_bucket(
            F.col(col_name),
            F.lit(bucket_range[0]),
            F.lit(bucket_range[1] + 1),
            LOOKUP_PERIODS,
        )

    return salted_join(
        df.withColumn("period", assign_bucket(point_col)),
        spans_df.withColumn(
            "period",
            F.explode(F.sequence(assign_bucket("first"), assign_bucket("last"))),
        ),
        [*keys, "period"],
        "left",
        condition=F.col(point_col).between(F.col("first"), F.col("last")),
    ).drop("period", "first", "last")


def _unsigned(position: Column) -> Column:
    return position.cast("long") + 2**31
