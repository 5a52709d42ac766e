"""A variant of the silver layer with automatically fixable data quality issues corrected.

The published tables still reflect the sources. These show what cleaning the sources would change.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.ordering import sort_key
from revload.functions.telemetry import (
    UNKNOWN_PRIORITY,
    priority_class,
    extract_priority,
)
from revload.operators.joins import lookup_join
from revload.operators.repeats import deduplicate_by_key
from revload.plans.silver import (
    UNLIMITED,
    CalendarLimits,
    Silver,
    build_calendar,
    clean_companies,
    clean_subscriptions,
    clean_tickets,
)
from revload.quality.keys import find_orphan_references, find_industry_label_variants
from revload.sources.extracts import Feeds
from revload.sources.scratch import materialize


def build_repaired_layer(
    raw: Feeds, as_of: date, limits: CalendarLimits = UNLIMITED
) -> Silver:
    """Build silver deduplicated by id, with company ids, industries and priorities normalized.

    Deduplication keeps the version at the latest lifecycle stage: a subscription with an end date
    over one without, and a solved ticket over an open one. All rows with a null id are kept.
    """
    companies = clean_companies(raw.companies)
    label_corrections = materialize(
        find_industry_label_variants(companies).select("industry", "usual_label")
    )
    id_corrections = materialize(
        find_orphan_references(raw).select("company_id", "likely_company_id").dropna()
    )

    subscriptions = _deduplicate_by_id(
        clean_subscriptions(raw.subscriptions), F.col("end_date")
    )
    is_unsolved = ~F.lower("status").eqNullSafe("solved")
    tickets = _deduplicate_by_id(
        _with_recovered_priority(raw.support_tickets), is_unsolved
    )
    return Silver(
        _apply_corrections(companies, label_corrections),
        _apply_corrections(subscriptions, id_corrections),
        _apply_corrections(tickets, id_corrections),
        build_calendar(subscriptions, as_of, limits),
    )


def _with_recovered_priority(raw_tickets: DataFrame) -> DataFrame:
    parsed_priority = F.nullif(priority_class("priority"), F.lit(UNKNOWN_PRIORITY))
    return (
        clean_tickets(raw_tickets, "telemetry_metadata")
        .withColumn(
            "priority",
            F.coalesce(parsed_priority, extract_priority("telemetry_metadata")),
        )
        .drop("telemetry_metadata")
    )


def _deduplicate_by_id(df: DataFrame, ordering: Column) -> DataFrame:
    """Deduplicate on the first column. The others break ties to make the result deterministic."""
    key, *tiebreakers = df.columns
    return deduplicate_by_key(df, key, sort_key(ordering, *tiebreakers))


def _apply_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace a column's values using a two-column lookup of invalid values and replacements."""
    column, replacement = corrections.columns
    joined = lookup_join(df, corrections, [column], "left")
    return joined.withColumn(column, F.coalesce(replacement, column)).drop(replacement)
