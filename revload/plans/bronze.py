"""Bronze layer: parse landed CSV lines into typed rows with ingestion timestamp and source file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.ratios import total
from revload.operators.joins import lookup_join
from revload.schemas import ENTITIES, Entity
from revload.sources.extracts import Feeds
from revload.sources.lakehouse import Lakehouse, Table
from revload.sources.scratch import frees_intermediates, materialize
from revload.sources.strict_csv import (
    audit_files,
    is_blank,
    is_header,
    is_record,
    parse_lines,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Result of a file-level bronze load. ``audit`` has one row per input file."""

    table: Table
    audit: Table
    rows_loaded: int
    files_loaded: int
    files_refused: int

    def refused_files(self) -> DataFrame:
        """Return each rejected file with its error and the error's location."""
        return self.audit.read_folder().filter(~F.col("loadable")).drop("loadable")


@dataclass(frozen=True)
class LineLoadResult:
    """Result of a line-level bronze load."""

    table: Table
    quarantine: Table
    rows_loaded: int
    lines_quarantined: int


def load_layer(lake: Lakehouse, lines: Feeds) -> dict[str, LoadResult]:
    """Overwrite the three bronze tables. A rejected file does not block other files or feeds."""
    return {
        entity.raw_table: load_files(lake, entity, feed_df)
        for entity, feed_df in zip(ENTITIES, lines)
    }


def read_layer(lake: Lakehouse) -> Feeds:
    return Feeds(*(lake.bronze(entity.raw_table).read() for entity in ENTITIES))


def load_files(lake: Lakehouse, entity: Entity, lines: DataFrame) -> LoadResult:
    """Overwrite a bronze table with the files whose header and records are all well formed."""
    result = _audit_load(lake, entity, lines)
    result.table.overwrite(_parse_valid_files(result, entity, lines))
    return result


@frees_intermediates
def append_new_files(lake: Lakehouse, entity: Entity, lines: DataFrame) -> LoadResult:
    """Idempotently append the well-formed files that have not been ingested yet.

    Ingested files are tracked by the table's own ``source_file`` column and each append is atomic,
    so an interrupted run cannot leave the ingestion state and the data inconsistent.
    """
    table = lake.bronze(entity.raw_table)
    table_exists = table.state() is not None
    if table_exists:
        ingested_files_df = materialize(table.read().select("source_file").distinct())
        lines = lookup_join(lines, ingested_files_df, ["source_file"], "left_anti")
    result = _audit_load(lake, entity, lines)
    if result.rows_loaded or not table_exists:
        table.append(_parse_valid_files(result, entity, lines))
    return result


def list_ingested_files(lake: Lakehouse, entity: Entity) -> list[str]:
    """List the already ingested files, which an append skips, so readers need not open them."""
    table = lake.bronze(entity.raw_table)
    file_rows = (
        table.read().select("source_file").distinct().collect() if table.state() else []
    )
    return [name for (name,) in file_rows]


@frees_intermediates
def salvage_lines(lake: Lakehouse, entity: Entity, lines: DataFrame) -> LineLoadResult:
    """Overwrite a bronze table with the valid records and its quarantine with the invalid lines.

    If a file's header is invalid or missing, its fields cannot be mapped to columns, so all of its
    lines are quarantined.
    """
    files_with_header_df = (
        lines.filter(is_header(entity)).select("source_file").distinct()
    )
    header_flags_df = materialize(
        files_with_header_df.withColumn("header_ok", F.lit(True))
    )
    data_lines_df = lines.filter(~is_blank() & ~is_header(entity))
    parsed_df = parse_lines(
        lookup_join(data_lines_df, header_flags_df, ["source_file"], "left"), entity
    )
    validated_df = parsed_df.withColumn(
        "reason", F.when(F.col("header_ok"), F.col("fault")).otherwise("bad_header")
    )
    is_invalid = F.col("reason").isNotNull()
    table = lake.bronze(entity.raw_table)
    quarantine = lake.bronze(f"{entity.raw_table}_quarantine")
    quarantined = quarantine.overwrite(
        validated_df.filter(is_invalid).select(
            "source_file", "line_no", "reason", "line_text"
        )
    )
    loaded = table.overwrite(_with_lineage(validated_df.filter(~is_invalid), entity))
    log.log(
        logging.WARNING if quarantined.rows else logging.INFO,
        "%s: %d records loaded, %d lines quarantined",
        table.name,
        loaded.rows,
        quarantined.rows,
    )
    return LineLoadResult(table, quarantine, loaded.rows, quarantined.rows)


def _audit_load(lake: Lakehouse, entity: Entity, lines: DataFrame) -> LoadResult:
    audit_table = lake.bronze(f"{entity.raw_table}_files")
    num_files = audit_table.overwrite(audit_files(lines, entity)).rows
    audit_df = audit_table.read_folder()
    num_rows, num_loadable = (
        audit_df.filter("loadable").agg(total("records"), F.count("*")).first()
    )
    result = LoadResult(
        lake.bronze(entity.raw_table),
        audit_table,
        num_rows,
        num_loadable,
        num_files - num_loadable,
    )
    if log.isEnabledFor(logging.WARNING):
        for file in result.refused_files().toLocalIterator():
            log.warning("%s refused %s", result.table.name, file.source_file)
    return result


def _parse_valid_files(
    result: LoadResult, entity: Entity, lines: DataFrame
) -> DataFrame:
    rejected_files_df = result.refused_files().select("source_file")
    records_df = lookup_join(
        lines.filter(is_record()), rejected_files_df, ["source_file"], "left_anti"
    )
    return _with_lineage(parse_lines(records_df, entity), entity)


def _with_lineage(records_df: DataFrame, entity: Entity) -> DataFrame:
    return records_df.select(
        *entity.columns,
        F.current_timestamp().alias("ingestion_timestamp"),
        "source_file",
    )
