"""Upsert change feeds into the stored silver tables."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import month_number, utc_day
from revload.operators.joins import lookup_join
from revload.operators.merge import (
    VERSION_COLUMN,
    latest_changes,
    filter_newer_changes,
    upsert_records,
)
from revload.operators.stacking import union_all
from revload.plans.silver import clean_tickets
from revload.schemas import SUBSCRIPTIONS, TICKETS, Entity
from revload.sources.lakehouse import Lakehouse, TableState
from revload.sources.scratch import frees_intermediates

_AFFECTED_MONTHS_SCHEMA = "company_id string, since int"


def silver_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest change per key in the silver schema, with ``last_change_id``."""
    if entity == TICKETS:
        cleaned = clean_tickets(feed, "change_id")
    else:
        cleaned = feed.select(*entity.columns, "change_id")
    return latest_changes(cleaned, entity.key)


def apply_feed(
    stored: DataFrame, feed: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Upsert a feed into a silver DataFrame; return the result and its :func:`affected_months`.

    A change replaces all rows with its key unless they come from the same or a later change. The
    upsert is therefore idempotent, and a feed can be applied in batches in any order.
    """
    updates = filter_newer_changes(silver_changes(feed, entity), stored, entity.key)
    return upsert_records(stored, updates, entity.key), affected_months(
        stored, updates, entity
    )


def affected_months(stored: DataFrame, updates: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``company_id`` and first affected month number (``since``) of changed records.

    Covers both the old and new version of each record. ``since`` is 0 for company records and
    null for other records without a date.
    """
    since = {
        SUBSCRIPTIONS.name: month_number("start_date"),
        TICKETS.name: month_number(utc_day("created_at")),
    }.get(entity.name, F.lit(0))
    replaced = lookup_join(
        stored, updates.select(entity.key), [entity.key], "left_semi"
    )
    return (
        union_all(replaced, updates)
        .select("company_id", since.alias("since"))
        .distinct()
    )


@frees_intermediates
def merge_feed(lake: Lakehouse, entity: Entity, feed: DataFrame) -> TableState:
    """Atomically upsert a feed into a stored silver table, with :func:`apply_feed` semantics.

    For tickets, only the old and new month partitions of changed records are rewritten. A feed
    with no new changes is a no-op. The affected months are saved for the next refresh.
    """
    table = lake.silver(entity.name)
    state = table.stored_state()
    stored = table.read_folder()
    updates = filter_newer_changes(silver_changes(feed, entity), stored, entity.key)
    if VERSION_COLUMN in stored.columns and updates.isEmpty():
        return state

    merge_folder = table.work / f"touched-{uuid.uuid4().hex}"
    affected_months(stored, updates, entity).write.parquet(merge_folder.uri)
    notes = {
        "merged_onto": merge_base_version(state),
        "merges": [*list_merge_folders(state), merge_folder.name],
    }
    if not state.monthly_by:
        return table.rewrite(
            state, upsert_records(stored, updates, entity.key), **notes
        )
    months_df = (
        lake.spark.read.schema(_AFFECTED_MONTHS_SCHEMA)
        .parquet(merge_folder.uri)
        .select("since")
        .distinct()
    )
    months = {month for (month,) in months_df.collect()}
    merged = upsert_records(table.read_months(months), updates, entity.key)
    return table.rewrite_months(state, months, merged, **notes)


def months_affected_by_merges(
    lake: Lakehouse, entity: Entity, offset: int
) -> DataFrame:
    """Read the :func:`affected_months` saved by each merge, skipping the first ``offset``."""
    table = lake.silver(entity.name)
    folders = [
        (table.work / name).uri
        for name in list_merge_folders(table.stored_state())[offset:]
    ]
    return lake.spark.read.schema(_AFFECTED_MONTHS_SCHEMA).parquet(*folders)


def merge_base_version(state: TableState) -> int:
    """Return the version of the table's last non-merge write."""
    return state.notes.get("merged_onto", state.version)


def list_merge_folders(state: TableState) -> list[str]:
    """List the affected-months folder of each merge since :func:`merge_base_version`."""
    return state.notes.get("merges", [])
