"""Duplicate detection and deduplication that avoid shuffling rows with unique keys.

Only the key column is counted; full rows are shuffled only for the few duplicated keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.operators.joins import lookup_join
from revload.operators.ranking import first_per_key
from revload.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key``, including null, that occur in more than one row."""
    return materialize(df.groupBy(key).count().filter(F.col("count") > 1).select(key))


def count_duplicate_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of duplicated keys, with each row's count in ``copies``."""
    duplicates_df = lookup_join(df, find_duplicate_keys(df, key), [key], "left_semi")
    return duplicates_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key.

    Rows with a null key are not considered duplicates and are all retained.
    """
    duplicate_keys_df = find_duplicate_keys(df, key).dropna()
    deduplicated_df = first_per_key(
        lookup_join(df, duplicate_keys_df, [key], "left_semi"), [key], order_by
    )
    return lookup_join(df, duplicate_keys_df, [key], "left_anti").unionByName(
        deduplicated_df
    )
