"""Source-to-fact reconciliation: which rows reach the fact table, which are dropped, and why."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import (
    MonthRange,
    month_start,
    date_to_month_number,
    utc_month,
)
from revload.functions.ratios import null_to_zero, total
from revload.operators.repeats import count_duplicate_versions
from revload.operators.stacking import literal_rows, union_all, union_with_label
from revload.plans.measures import billing_spans, with_billed_months
from revload.plans.silver import Silver, build_calendar, calendar_range
from revload.schemas import SUBSCRIPTIONS, TICKETS, Entity
from revload.sources.extracts import Feeds

PLAUSIBLE_YEARS = 30

OUTCOMES = ("unknown_company", "no_date", "no_month", "counted")
_MEASURES = {SUBSCRIPTIONS.raw_table: "mrr", TICKETS.raw_table: "support_load_score"}
_TOTAL_TYPE = "decimal(33,2)"


def reconcile(silver: Silver, fact: DataFrame, as_of: date) -> DataFrame:
    """Return row counts and totals by source and outcome. ``counted`` must match the fact total.

    A subscription contributes its amount per billed calendar month; a ticket, 1 plus its hours.
    """
    calendar = calendar_range(silver.calendar)
    billed_months = _billed_months_in_calendar(calendar)
    subscriptions = with_billed_months(silver.subscriptions, as_of).select(
        "company_id",
        _classify_outcome(F.col("start_date"), in_calendar=billed_months > 0),
        (F.col("amount") * billed_months).alias("worth"),
    )
    created_at = F.col("created_at")
    tickets = silver.support_tickets.select(
        "company_id",
        _classify_outcome(created_at, in_calendar=calendar.holds_instant(created_at)),
        (null_to_zero("resolution_time_hours") + 1).alias("worth"),
    )
    known_ids = silver.companies.select("company_id", F.lit(True).alias("known"))
    source_totals = (
        union_with_label("source", dict(zip(_MEASURES, (subscriptions, tickets))))
        .groupBy("company_id", "source", "fate")
        .agg(F.count("*").alias("rows"), F.sum("worth").alias("worth"))
        .join(known_ids, "company_id", "left")
        .withColumn(
            "fate", F.when(F.col("known"), F.col("fate")).otherwise("unknown_company")
        )
    )
    fact_totals = (
        fact.agg(
            *[total(measure).alias(source) for source, measure in _MEASURES.items()]
        )
        .withColumn("fate", F.lit("counted"))
        .unpivot("fate", list(_MEASURES), "source", "in_fact")
    )
    all_outcomes = literal_rows(
        fact.sparkSession,
        list(product(_MEASURES, OUTCOMES)),
        "source string, fate string",
    )
    return (
        union_all(source_totals, fact_totals, all_outcomes)
        .groupBy("source", "fate")
        .agg(
            total("rows").alias("row_count"),
            total("worth").cast(_TOTAL_TYPE).alias("source_total"),
            F.sum("in_fact").cast(_TOTAL_TYPE).alias("fact_total"),
        )
    )


def duplicate_row_impact(raw: Feeds, fact: DataFrame, as_of: date) -> DataFrame:
    """Return monthly revenue and support load, and how much of each comes from exact duplicates."""

    def find_duplicates(df: DataFrame, entity: Entity) -> DataFrame:
        duplicates = count_duplicate_versions(
            df.select(*entity.columns), entity.key
        ).filter("copies > 1")
        return duplicates.join(
            raw.companies.select("company_id").distinct(), "company_id", "left_semi"
        )

    extra_copies = F.col("copies") - 1
    duplicate_mrr = billing_spans(
        find_duplicates(raw.subscriptions, SUBSCRIPTIONS), as_of
    ).select(
        F.explode(F.sequence("first", "last")).alias("month"),
        (F.col("amount") * extra_copies).alias("repeated_mrr"),
    )
    load_score = F.col("ticket_id").isNotNull().cast("int") + null_to_zero(
        "resolution_time_hours"
    )
    duplicate_load = find_duplicates(raw.support_tickets, TICKETS).select(
        utc_month("created_at").alias("metric_month"),
        (load_score * extra_copies).alias("repeated_load"),
    )
    return (
        union_all(
            fact,
            duplicate_mrr.withColumn("metric_month", month_start(F.col("month"))),
            duplicate_load,
        )
        .groupBy("metric_month")
        .agg(
            F.sum("mrr").alias("mrr"),
            total("repeated_mrr").cast("decimal(31,2)").alias("repeated_mrr"),
            F.sum("support_load_score").alias("support_load"),
            total("repeated_load").cast("decimal(34,2)").alias("repeated_load"),
        )
        .filter(F.col("mrr").isNotNull())
    )


def calendar_warnings(silver: Silver, as_of: date) -> list[str]:
    """Return warnings about data excluded by the calendar limits and about implausible dates."""
    actual_range = calendar_range(silver.calendar)
    full_range = calendar_range(build_calendar(silver.subscriptions, as_of))
    messages = []
    if full_range and (
        full_range.first < actual_range.first or actual_range.last < full_range.last
    ):
        subscriptions = billing_spans(silver.subscriptions, as_of)
        excluded_months = F.col("billed_months") - _billed_months_in_calendar(
            actual_range
        )
        excluded_revenue = subscriptions.agg(
            total(F.col("amount") * excluded_months)
        ).first()[0]
        created_at = F.col("created_at")
        is_excluded = full_range.holds_instant(
            created_at
        ) & ~actual_range.holds_instant(created_at)
        messages.append(
            f"the calendar's limits leave out revenue of {excluded_revenue}"
            f" and {silver.support_tickets.filter(is_excluded).count()} tickets"
        )
    as_of_month = date_to_month_number(as_of)
    if (
        actual_range
        and max(actual_range.last - as_of_month, as_of_month - actual_range.first)
        > 12 * PLAUSIBLE_YEARS
    ):
        messages.append(
            f"the calendar runs from {actual_range.first // 12} to {actual_range.last // 12}, and every company"
            " gets a row in each month; is a start or end date a placeholder?"
        )
    return messages


def _billed_months_in_calendar(calendar: MonthRange) -> Column:
    overlap = (
        F.least("last", F.lit(calendar.last))
        - F.greatest("first", F.lit(calendar.first))
        + 1
    )
    return F.least("billed_months", F.greatest(overlap, F.lit(0)))


def _classify_outcome(record_date: Column, in_calendar: Column) -> Column:
    outcome = (
        F.when(record_date.isNull(), "no_date")
        .when(in_calendar, "counted")
        .otherwise("no_month")
    )
    return outcome.alias("fate")
