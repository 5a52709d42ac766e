"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key.

Joins are null-safe, so null is treated like any other key. If null keys should not match, drop
them from the lookup side first.
"""

from decimal import Decimal
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` fits in ``BROADCAST_BYTES``, otherwise a salted join.

    Estimating the size takes an extra scan, so ``lookup_df`` should be stored or materialized.
    """
    if lookup_df.agg(fits_broadcast(lookup_df)).first()[0]:
        return _join(rows, F.broadcast(lookup_df), keys, how)
    return salted_join(rows, lookup_df, keys, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread them across the shuffle partitions.

    A key is hot if it would fill half an average partition, so there are at most twice as many hot
    keys as partitions, and only their lookup rows are replicated. Salting by input partition ID
    spreads even identical rows and stays deterministic when a task is retried.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    hot_keys_df = frequent_values(
        rows.select(key_hash.alias("key")), "key", 1 / (2 * num_partitions)
    )
    is_hot = key_hash.isin([row.key for row in hot_keys_df.collect()])
    salt = F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    )
    return _join(
        rows.withColumn("_salt", salt),
        lookup_df.withColumn("_salt", lookup_salts),
        [*keys, "_salt"],
        how,
        condition,
    ).drop("_salt")


def frequent_values(
    rows: DataFrame, column: str, min_share: float | Decimal
) -> DataFrame:
    """Return values found in at least ``min_share`` of rows, with ``count`` and row ``total``."""
    counts_df = rows.groupBy(column).count()
    total_rows = counts_df.agg(F.sum("count")).scalar()
    return counts_df.withColumn("total", total_rows).filter(
        F.col("count") >= F.col("total") * F.lit(min_share)
    )


def fits_broadcast(rows: DataFrame) -> Column:
    """Build an aggregate expression that checks whether ``rows`` fits in ``BROADCAST_BYTES``.

    The size is deliberately overestimated and assumes primitive column types.
    """
    string_bytes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = reduce(add, string_bytes, F.lit(24 * (len(rows.columns) + 1)))
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= BROADCAST_BYTES


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in lookup_keys.items()
    ]
    join_condition = reduce(
        and_, key_conditions if condition is None else [*key_conditions, condition]
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(lookup_keys), join_condition, how
    )
    return joined_df.drop(*lookup_keys.values())
