"""The two business measures: monthly recurring revenue (MRR) and support load."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import month_number, month_start, utc_month
from revload.functions.ratios import null_to_zero, total
from revload.functions.telemetry import is_high_priority
from revload.operators.spans import OPEN_END, sum_active_spans

MRR_TYPE = "decimal(20,2)"
LOAD_TYPE = "decimal(23,2)"
SPIKE_PERCENT = 200


def with_billed_months(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Add the ``first`` and ``last`` billed month numbers, ``billed_months`` and ``amount``.

    Revenue depends only on the dates, regardless of status. Partial months are billed in full, and
    open-ended subscriptions run through ``as_of``. ``billed_months`` is 0 if the start date is null
    or the end month precedes the start month.
    """
    return subscriptions.withColumns(
        {
            "first": month_number("start_date"),
            "last": month_number(F.coalesce("end_date", F.lit(as_of))),
            "amount": null_to_zero("monthly_amount"),
        }
    ).withColumn(
        "billed_months", F.greatest(F.col("last") - F.col("first") + 1, F.lit(0))
    )


def billing_spans(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return subscriptions with a company and at least one billed month, as month-number spans."""
    return with_billed_months(subscriptions, as_of).filter(
        F.col("company_id").isNotNull() & (F.col("billed_months") > 0)
    )


def coverage_spans(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with a company and at least one active day, as epoch-day spans."""
    return subscriptions.withColumns(
        {
            "first": F.unix_date("start_date"),
            "last": F.coalesce(F.unix_date("end_date"), F.lit(OPEN_END)),
        }
    ).filter(F.col("company_id").isNotNull() & (F.col("first") <= F.col("last")))


def expand_spans_to_months(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Return the count and total amount of active billing spans per key and covered month.

    Only span boundaries are shuffled; the months in between are generated after the shuffle.
    """
    return (
        sum_active_spans(spans, keys, ["amount"])
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .select(
            *keys,
            month_start(F.col("month")).alias("metric_month"),
            F.col("spans").alias("subscriptions"),
            F.col("amount").cast(MRR_TYPE).alias("mrr"),
        )
    )


def mrr_by_month(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return the subscription count and MRR per company and billed month."""
    return expand_spans_to_months(billing_spans(subscriptions, as_of), ["company_id"])


def support_load() -> Column:
    """Aggregate support load as ticket count plus resolution hours; an open ticket counts as 1."""
    return (F.count("*") + total("resolution_time_hours")).cast(LOAD_TYPE)


def dated_tickets(tickets: DataFrame) -> DataFrame:
    """Filter to tickets with a company and a creation time, and add ``ticket_month``."""
    return tickets.filter(
        F.col("company_id").isNotNull() & F.col("created_at").isNotNull()
    ).withColumn("ticket_month", utc_month("created_at"))


def support_by_month(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets, high-priority tickets and load by company and month (batch or stream)."""
    return (
        dated_tickets(tickets)
        .groupBy("company_id", "ticket_month")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_high_priority("priority")).alias("priority_tickets"),
            support_load().alias("support_load_score"),
        )
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or null if ``previous`` is 0."""
    return F.try_divide(current - previous, previous) * 100


def is_spike(
    current: Column, previous: Column, threshold_pct: int = SPIKE_PERCENT
) -> Column:
    """Return whether a count rose by more than ``threshold_pct``; any rise from 0 qualifies."""
    return current * 100 > previous * (100 + threshold_pct)
