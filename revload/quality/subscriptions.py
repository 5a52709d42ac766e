"""Audits of the billing history used to calculate revenue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.operators.joins import salted_join
from revload.operators.spans import overlap_counts
from revload.plans.measures import coverage_spans
from revload.quality.checks import explode_issues


def find_status_conflicts(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return one row for each status or date inconsistency in a subscription row.

    Revenue is based on the dates and ignores status, so these rows may be billed incorrectly.
    """
    status = F.lower("status")
    start = F.col("start_date")
    end = F.col("end_date")
    issue = explode_issues(
        cancelled_without_end=(status == "cancelled") & end.isNull(),
        active_but_ended=(status == "active") & (end < as_of),
        unknown_status=status.isNull() | ~status.isin("active", "cancelled"),
        no_start=start.isNull(),
        end_before_start=end < start,
        starts_in_future=start > as_of,
    )
    return subscriptions.select(
        "subscription_id", "company_id", issue, "status", start, end, "monthly_amount"
    )


def find_overlaps(subscriptions: DataFrame) -> DataFrame:
    """Find overlapping date ranges for the same company and plan, which double-count revenue."""
    keys = ["company_id", "plan_name"]
    spans = coverage_spans(subscriptions)
    counts = overlap_counts(spans, keys).filter(F.col("overlaps") > 0)
    return salted_join(spans, counts, [*keys, "first", "last"], "inner").select(
        "subscription_id",
        *keys,
        "start_date",
        "end_date",
        F.col("overlaps").alias("overlapping_rows"),
    )
