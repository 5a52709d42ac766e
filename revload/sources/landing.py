"""Read CSV exports from a landing folder as numbered lines."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revload.operators.joins import lookup_join
from revload.operators.stacking import literal_rows
from revload.schemas import LINES_SCHEMA, Entity
from revload.sources.folders import Folder
from revload.sources.scratch import materialize


def read_landing_lines(
    spark: SparkSession,
    folder: str,
    entity: Entity,
    excluded_files: Collection[str] = (),
) -> DataFrame:
    """Read lines from the files and folders prefixed with the entity's raw table name.

    The folder must exist; if no files match, the result is empty. An empty file yields one blank
    line so that it fails header validation. ``excluded_files`` are never opened.
    """
    landing = Folder(spark, folder)
    if not landing.exists():
        raise FileNotFoundError(f"there is no folder {landing.uri}")
    files = sorted(
        set(landing.files(f"{entity.raw_table}*")).difference(excluded_files)
    )
    placeholders = literal_rows(spark, [(file, 1, "") for file in files], LINES_SCHEMA)
    if not files:
        return placeholders
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    lines, splits = _number_lines(spark.read.text(escaped_paths, lineSep="\n"))
    return lines.unionByName(placeholders.join(splits, "source_file", "left_anti"))


def _number_lines(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a text scan's lines (``source_file``, ``line_no``, ``line_text``) and split offsets.

    Large files stay split: a line's number is its position in its split plus the line count of
    the preceding splits. Materializing the lines once makes those positions stable and ensures
    the audit and the load see the same content even if a file is replaced in between.
    """
    escaped_path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    lines = materialize(
        text_df.select(
            F.url_decode(escaped_path).alias("source_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    split_offsets = materialize(
        lines.groupBy("source_file", "split")
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "source_file", "split", (running_count - F.col("last_place")).alias("shift")
        )
    )
    numbered_lines = lookup_join(
        lines, split_offsets, ["source_file", "split"], "inner"
    ).select(
        "source_file", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )
    return numbered_lines, split_offsets
