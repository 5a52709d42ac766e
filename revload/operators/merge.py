"""Upserts from a change data capture (CDC) feed where each row is a record's full new state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.operators.joins import lookup_join
from revload.operators.ranking import first_per_key
from revload.sources.scratch import materialize

VERSION_COLUMN = "last_change_id"


def with_version_column(target_df: DataFrame) -> DataFrame:
    """Add a null ``last_change_id`` column if it is missing, as it is before the first merge."""
    if VERSION_COLUMN in target_df.columns:
        return target_df
    return target_df.withColumn(VERSION_COLUMN, F.lit(None).cast("long"))


def latest_changes(changes_df: DataFrame, *keys: str) -> DataFrame:
    """Return each key's latest change by ``change_id``, which is renamed to ``last_change_id``."""
    newest_first = F.bitwise_not("change_id")
    return first_per_key(changes_df, list(keys), newest_first).withColumnRenamed(
        "change_id", VERSION_COLUMN
    )


def filter_newer_changes(
    latest_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Materialize the latest changes that are not already applied or superseded in ``target_df``.

    Only target rows written by a change take part in the join, and those are unique per key.
    """
    applied_df = (
        with_version_column(target_df)
        .select(key, F.col(VERSION_COLUMN).alias("applied"))
        .dropna()
    )
    return materialize(
        latest_df.join(applied_df, key, "left")
        .filter(F.col("applied").isNull() | (F.col(VERSION_COLUMN) > F.col("applied")))
        .select(*latest_df.columns)
    )


def upsert_records(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert the materialized ``updates_df``, replacing all target rows with a matching key."""
    unchanged_df = lookup_join(
        with_version_column(target_df), updates_df.select(key), [key], "left_anti"
    )
    return unchanged_df.unionByName(updates_df)
