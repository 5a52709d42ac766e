"""Gold layer: product usage per company, alongside revenue and support load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import MonthRange, date_to_month_number
from revload.functions.ratios import null_to_zero, ratio, total
from revload.operators.joins import lookup_join
from revload.plans.silver import Silver, calendar_range
from revload.schemas import USAGE_SCHEMA
from revload.sources.lakehouse import Lakehouse
from revload.sources.scratch import materialize

ENGAGEMENT_TABLE = "company_engagement"
QUARANTINE_TABLE = "product_usage_quarantine"


def write_engagement(
    lake: Lakehouse,
    silver: Silver,
    fact_df: DataFrame,
    usage_df: DataFrame,
    as_of: date,
) -> dict[str, int]:
    """Overwrite the engagement fact and usage quarantine tables, and return their row counts."""
    reports_df = materialize(validate_usage_reports(usage_df, silver, as_of))
    is_valid = F.col("reason").isNull()
    engagement_df = build_engagement(fact_df, reports_df.filter(is_valid), as_of)
    return {
        QUARANTINE_TABLE: lake.silver(QUARANTINE_TABLE)
        .overwrite(reports_df.filter(~is_valid))
        .rows,
        ENGAGEMENT_TABLE: lake.gold(ENGAGEMENT_TABLE).overwrite(engagement_df).rows,
    }


def validate_usage_reports(
    usage_df: DataFrame, silver: Silver, as_of: date
) -> DataFrame:
    """Deduplicate usage reports and add the first failed check as ``reason`` (null if valid)."""
    calendar = calendar_range(silver.calendar)
    elapsed_months = MonthRange(
        calendar.first, min(calendar.last, date_to_month_number(as_of))
    )
    checks = {
        "bad_seats": F.col("seats") > 0,
        "bad_active_seats": F.col("active_seats").between(0, F.col("seats")),
        "unknown_company": F.col("known"),
        "month_not_reported": elapsed_months.holds_month(
            F.trunc("usage_month", "month")
        ),
    }
    reason = F.coalesce(
        *(F.when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    known_companies_df = materialize(
        silver.companies.select("company_id", F.lit(True).alias("known"))
    )
    columns = USAGE_SCHEMA.fieldNames()
    reports_df = lookup_join(
        usage_df.select(*columns).distinct(), known_companies_df, ["company_id"], "left"
    )
    return reports_df.select(*columns, reason.alias("reason"))


def aggregate_monthly_usage(reports_df: DataFrame) -> DataFrame:
    """Aggregate valid reports into workspaces, seats, active seats and logins per company-month."""
    return reports_df.groupBy(
        "company_id", F.trunc("usage_month", "month").alias("metric_month")
    ).agg(
        F.count_distinct("workspace_id").alias("workspaces"),
        *(total(name).alias(name) for name in ("seats", "active_seats", "logins")),
    )


def build_engagement(
    fact_df: DataFrame, reports_df: DataFrame, as_of: date
) -> DataFrame:
    """Build usage metrics for company-months up to ``as_of`` that have revenue or a valid report.

    ``engagement`` is the share of seats that were active. Usage metrics default to 0 for months
    without a report.
    """
    monthly_usage_df = aggregate_monthly_usage(reports_df)
    measures = ["mrr", "support_load_score", *monthly_usage_df.columns[2:]]
    active_seats = F.col("active_seats")
    support_load = F.col("support_load_score")
    return (
        fact_df.filter(F.col("metric_month") <= as_of)
        # Most fact rows are all zeros. Skip shuffling them; the full join restores any with usage.
        .filter((F.col("mrr") != 0) | (support_load != 0))
        .join(monthly_usage_df, ["company_id", "metric_month"], "full")
        .filter((F.col("mrr") > 0) | F.col("seats").isNotNull())
        .select(
            "company_id",
            "metric_month",
            *(null_to_zero(name).alias(name) for name in measures),
        )
        .withColumn("engagement", ratio(active_seats, F.col("seats")))
        .withColumn("load_per_active_seat", ratio(support_load, active_seats))
    )
