"""Top-N, ranking and cumulative sum operators that avoid sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.operators.stacking import literal_rows
from revload.sources.scratch import materialize, release


def first_per_key(df: DataFrame, keys: list[str], order_by: Column) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    first_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), order_by).alias("best")
    )
    return first_df.select(*keys, "best.*").select(*df.columns)


def top_n(df: DataFrame, order_by: Column, n: int, rank_col: str) -> DataFrame:
    """Return the ``n`` rows with the smallest ``order_by``, with a leading 1-based ``rank_col``."""
    sortable_row = F.struct(order_by.alias("order"), F.struct(*df.columns).alias("row"))
    return (
        df.select(sortable_row.alias("ranked"))
        .orderBy("ranked.order")
        .limit(n)
        .agg(F.sort_array(F.collect_list("ranked")).alias("leaders"))
        .select(F.posexplode("leaders").alias("place", "ranked"))
        .select((F.col("place") + 1).alias(rank_col), "ranked.row.*")
    )


def top_n_per_key(
    df: DataFrame, keys: list[str], order_by: Column, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based ``rank_col``.

    Spark limits each input partition to its top ``n`` rows per key before the shuffle, as long as
    ``n`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_cumulative_sums(
    df: DataFrame, order_by: list[Column], measures: list[str]
) -> DataFrame:
    """Add a 1-based ``position`` and, per measure, ``cumulative_<measure>`` and ``total_<measure>``.

    ``order_by`` must have no ties and measures must be non-null. Rows are range-partitioned and
    each partition is summed independently. Computing the partition offsets collects one row of
    subtotals per range, so at most one row per shuffle partition reaches the driver.
    """
    # Materialize first because range partitioning takes an extra pass to sample its boundaries.
    materialized_df = materialize(df)
    partitioned_df = materialized_df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    release(materialized_df)
    subtotals_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("_rows_before"),
        *[F.sum(measure).alias(f"_before_{measure}") for measure in measures],
    )
    offsets, running_totals = [], [0] * (1 + len(measures))
    for partition_id, *subtotals in sorted(subtotals_df.collect()):
        offsets.append((partition_id, *running_totals))
        running_totals = [acc + value for acc, value in zip(running_totals, subtotals)]

    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {
        "position": F.col("_rows_before") + F.row_number().over(partition_window)
    }
    for measure, grand_total in zip(measures, running_totals[1:]):
        new_cols[f"cumulative_{measure}"] = F.col(f"_before_{measure}") + F.sum(
            measure
        ).over(running_window)
        new_cols[f"total_{measure}"] = F.lit(grand_total)
    offsets_df = F.broadcast(
        literal_rows(df.sparkSession, offsets, subtotals_df.schema)
    )
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumns(new_cols)
        .drop(*subtotals_df.columns)
    )
