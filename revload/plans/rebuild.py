"""Jobs that rebuild multiple layers in one run."""

import logging
import re
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from revload.functions.ratios import total
from revload.operators.stacking import literal_rows
from revload.plans import bronze as bronze_layer
from revload.plans import gold
from revload.plans import silver as silver_layer
from revload.plans.bronze import LoadResult
from revload.plans.gold import STANDARD_RULES, SpikeRules
from revload.plans.silver import UNLIMITED, CalendarLimits, Silver
from revload.quality import validation
from revload.sources.extracts import Feeds
from revload.sources.lakehouse import Lakehouse, Table, TableState

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOptions:
    """Calendar limits, spike rules and fact table layout for a rebuild."""

    limits: CalendarLimits = UNLIMITED
    rules: SpikeRules = STANDARD_RULES
    buckets: int | None = None
    by_month: bool = False

    def store_fact(self, lake: Lakehouse, as_of: date, **notes: Any) -> TableState:
        layout = {"buckets": self.buckets, "by_month": self.by_month}
        return gold.store_fact(lake, as_of, self.rules, **layout, **notes)


DEFAULT_OPTIONS = BuildOptions()


@dataclass(frozen=True)
class RebuildReport:
    """Row counts per table, load results per bronze table, and one row per validation check."""

    rows: dict[str, int]
    loads: dict[str, LoadResult]
    checks: list[Row]


def rebuild_all(
    lake: Lakehouse, lines: Feeds, as_of: date, options: BuildOptions = DEFAULT_OPTIONS
) -> RebuildReport:
    """Load CSV lines into bronze, build silver and gold from the stored layers, and validate.

    Rejected files and failed checks are only reported; they neither delete rows nor fail the run.
    """
    loads = bronze_layer.load_layer(lake, lines)
    row_counts = {name: load.rows_loaded for name, load in loads.items()}
    row_counts |= silver_layer.write_layer(
        lake, bronze_layer.read_layer(lake), as_of, options.limits
    )
    row_counts[gold.FACT_TABLE] = options.store_fact(lake, as_of).rows
    checks = validation.validate_layers(lake, as_of).collect()
    for check in checks:
        log.log(
            logging.INFO if check.passed else logging.WARNING,
            "%s %s: %d violations in %d rows",
            check.table_name,
            check.check_name,
            check.violations,
            check.rows_checked,
        )
    return RebuildReport(row_counts, loads, checks)


def republish(
    lake: Lakehouse, bronze: Feeds, as_of: date, options: BuildOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Overwrite silver and gold, then read each table back as an external reader would.

    Returns row counts by path and by catalog name, plus total revenue and load for the fact table.
    """
    silver_layer.write_layer(lake, bronze, as_of, options.limits)
    options.store_fact(lake, as_of)
    spark, summary_rows = lake.spark, []
    for table in [*map(lake.silver, Silver._fields), gold.fact_table(lake)]:
        df = spark.read.load(
            table.folder.uri, lake.file_format, recursiveFileLookup=True
        )
        measures = (
            ["mrr", "support_load_score"]
            if table.folder.name == gold.FACT_TABLE
            else []
        )
        path_row_count, *totals = df.agg(F.count("*"), *map(total, measures)).first()
        catalog_row_count = spark.table(table.name).count()
        summary_rows.append(
            (as_of, table.folder.name, path_row_count, catalog_row_count, *totals)
        )
    return literal_rows(
        spark,
        summary_rows,
        "as_of date, table_name string, rows_by_folder bigint, rows_by_name bigint,"
        " mrr decimal(30,2), support_load decimal(33,2)",
    )


def resumable_rebuild(
    lake: Lakehouse,
    bronze: Feeds,
    as_of: date,
    label: str = "rebuild",
    options: BuildOptions = DEFAULT_OPTIONS,
) -> dict[str, TableState]:
    """Build silver and gold, skipping tables completed by an earlier run of the same rebuild.

    A rebuild is identified by ``label`` and ``as_of``, so use a new label when the bronze data or
    options change. The ``rebuild`` id and ``run`` number are committed in each table's notes, so
    there is no separate checkpoint that an interruption could leave out of sync with the tables.
    """
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"a rebuild label takes letters, digits and . _ -, not {label!r}"
        )
    rebuild_id = f"{label}-{as_of.isoformat()}"
    run_metadata = {"rebuild": rebuild_id, "run": _start_run(lake, rebuild_id)}
    states: dict[str, TableState] = {}

    def get_reusable_state(table: Table) -> TableState | None:
        state = table.state()
        inputs_unchanged = all(
            upstream.notes["run"] < run_metadata["run"] for upstream in states.values()
        )
        return (
            state
            if inputs_unchanged and state and state.notes.get("rebuild") == rebuild_id
            else None
        )

    for name in Silver._fields:
        states[name] = get_reusable_state(
            lake.silver(name)
        ) or silver_layer.write_table(
            lake, name, bronze, as_of, options.limits, **run_metadata
        )
    states[gold.FACT_TABLE] = get_reusable_state(
        gold.fact_table(lake)
    ) or options.store_fact(lake, as_of, **run_metadata)
    return states


def _start_run(lake: Lakehouse, rebuild_id: str) -> int:
    runs_folder = lake.root / f"_rebuilds/{rebuild_id}"
    run_number = len(runs_folder.matches("run-*.json")) + 1
    runs_folder.write_json(
        f"run-{run_number}.json", {"application": lake.spark.sparkContext.applicationId}
    )
    return run_number
