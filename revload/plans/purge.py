"""Retention purge: delete long-inactive companies from the silver tables and the fact table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import utc_midnight
from revload.operators.joins import lookup_join
from revload.operators.stacking import literal_rows, union_all
from revload.plans import gold
from revload.plans.silver import Silver, read_layer
from revload.schemas import ENTITIES
from revload.sources.lakehouse import Lakehouse, Table
from revload.sources.scratch import materialize

RETENTION_MONTHS = 24
ERASED_COMPANIES_TABLE = "erased_companies"


class PurgeResult(NamedTuple):
    """Erased and retained row counts per table, and stale folders that may hold erased rows."""

    summary: DataFrame
    folders_to_expire: list[str]


def find_expired_companies(silver: Silver, cutoff: date) -> DataFrame:
    """Return companies created before ``cutoff`` (UTC) with no subscription or ticket since.

    A company is retained if its creation time is null or it has an open-ended subscription.
    Tickets without a timestamp do not count as activity.
    """
    cutoff_ts = utc_midnight(F.lit(cutoff))
    has_ended = (F.col("end_date") < cutoff).eqNullSafe(True)
    active_ids = union_all(
        silver.subscriptions.filter(~has_ended).select("company_id"),
        silver.support_tickets.filter(F.col("created_at") >= cutoff_ts).select(
            "company_id"
        ),
    )
    candidate_ids = silver.companies.filter(F.col("created_at") < cutoff_ts).select(
        "company_id"
    )
    return candidate_ids.join(active_ids.distinct(), "company_id", "left_anti")


def purge(lake: Lakehouse, cutoff: date) -> PurgeResult:
    """Delete all rows of the companies returned by :func:`find_expired_companies`.

    The calendar and all other rows are retained. The expired ids are first appended to the
    persistent table ``silver.erased_companies``. The companies table is rewritten last, so
    rerunning an interrupted purge finds the same companies.

    Superseded files are deleted only from a scratch lakehouse, which this application created. For
    a persistent lakehouse their folders are returned, and erasure is complete once they are expired.
    """
    expired_ids = materialize(find_expired_companies(read_layer(lake), cutoff))
    _record_erased_companies(lake.silver(ERASED_COMPANIES_TABLE), expired_ids, cutoff)
    tables = [
        gold.fact_table(lake),
        *(lake.silver(entity.name) for entity in reversed(ENTITIES)),
    ]
    summary_rows = [_erase_company_rows(table, expired_ids) for table in tables]
    stale_folders = [folder for table in tables for folder in table.unused_folders()]
    for folder in stale_folders:
        if folder.is_temporary:
            folder.remove_temporary()
    schema = (
        "table_name string, rows_erased bigint, rows_kept bigint, companies_kept bigint"
    )
    return PurgeResult(
        literal_rows(lake.spark, summary_rows, schema),
        [folder.uri for folder in stale_folders if not folder.is_temporary],
    )


def _record_erased_companies(
    audit_table: Table, expired_ids: DataFrame, cutoff: date
) -> None:
    entries = expired_ids.withColumn("cutoff", F.lit(cutoff))
    if audit_table.state():
        entries = entries.subtract(audit_table.read())
    if not audit_table.state() or not entries.isEmpty():
        audit_table.append(entries)


def _erase_company_rows(
    table: Table, expired_ids: DataFrame
) -> tuple[str, int, int, int]:
    initial_state = table.stored_state()
    df = table.read()
    if not lookup_join(df, expired_ids, ["company_id"], "left_semi").isEmpty():
        table.rewrite(
            initial_state, lookup_join(df, expired_ids, ["company_id"], "left_anti")
        )
    row_count, company_count = (
        table.read().agg(F.count("*"), F.count_distinct("company_id")).first()
    )
    return table.folder.name, initial_state.rows - row_count, row_count, company_count
