"""Lightweight profiling of the sources before a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.sketches import distinct_sketch
from revload.operators.stacking import union_with_label
from revload.schemas import ENTITIES
from revload.sources.extracts import Feeds
from revload.sources.strict_csv import audit_files


def profile_columns(raw: Feeds) -> DataFrame:
    """Compute row, null and approximate distinct counts per column, scanning each table once."""
    profiles = {
        entity.raw_table: df.agg(
            F.array(*map(_profile_column, entity.columns)).alias("columns")
        ).select(F.inline("columns"))
        for entity, df in zip(ENTITIES, raw)
    }
    return union_with_label("table_name", profiles)


def audit_landing(lines: Feeds) -> DataFrame:
    """Report whether each feed's CSV files would load, and where each one first fails."""
    return union_with_label(
        "feed",
        {
            entity.lines_table: audit_files(feed, entity)
            for entity, feed in zip(ENTITIES, lines)
        },
    )


def _profile_column(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(column)).alias("null_count"),
        F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
    )
