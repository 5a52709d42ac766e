"""Readers for Parquet extracts, stored as one ``<table>.parquet`` file or folder per table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revload.schemas import ENTITIES, LINES_SCHEMA, USAGE_SCHEMA, Entity

# As-of dates for the named queries: the full dump date and the last day of the change feeds.
DUMP_DATE = date(2026, 6, 30)
CHANGES_DATE = date(2026, 7, 31)


class Feeds(NamedTuple):
    """One DataFrame per entity, in the order of ``ENTITIES``."""

    companies: DataFrame
    subscriptions: DataFrame
    support_tickets: DataFrame


def read_dump(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's full dump with its declared schema."""
    return _read(spark, folder, entity.raw_table, entity.schema)


def read_lines(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's raw CSV exports, one row per line."""
    return _read(spark, folder, entity.lines_table, LINES_SCHEMA)


def read_changes(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's change feed."""
    return _read(spark, folder, entity.changes_table, entity.change_schema)


def read_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Read monthly product usage per workspace."""
    return _read(spark, folder, "product_usage", USAGE_SCHEMA)


def read_all_dumps(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(*(read_dump(spark, folder, entity) for entity in ENTITIES))


def read_all_lines(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(*(read_lines(spark, folder, entity) for entity in ENTITIES))


def read_all_changes(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(*(read_changes(spark, folder, entity) for entity in ENTITIES))


def _read(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")
