"""Filters, windows and aggregations shared by reports on the gold fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revload.functions.dates import in_trailing_months
from revload.functions.ratios import total


def elapsed_months(fact: DataFrame, as_of: date) -> DataFrame:
    """Filter out the future months that contracted end dates add to the calendar."""
    return fact.filter(F.col("metric_month") <= as_of)


def has_revenue_and_load() -> Column:
    """Return whether a company-month has both revenue and load, so that its ratio is meaningful."""
    return (F.col("mrr") != 0) & (F.col("support_load_score") != 0)


def is_paid() -> Column:
    return F.col("mrr") > 0


def company_month_window() -> WindowSpec:
    return Window.partitionBy("company_id").orderBy("metric_month")


def first_paid_month() -> Column:
    """Return a window expression for the company's first paid month, null if it never paid."""
    return F.min(F.when(is_paid(), F.col("metric_month"))).over(
        Window.partitionBy("company_id")
    )


def sum_revenue_and_load(
    condition: Column | None = None, prefix: str = ""
) -> list[Column]:
    """Return ``mrr`` and ``support_load`` sum expressions over rows matching ``condition``."""
    return [
        total("mrr", condition).alias(f"{prefix}mrr"),
        total("support_load_score", condition).alias(f"{prefix}support_load"),
    ]


def reaggregate_revenue_and_load() -> list[Column]:
    """Return aggregates that roll up :func:`sum_revenue_and_load`, preserving names and types."""
    return [
        F.sum("mrr").cast("decimal(30,2)").alias("mrr"),
        F.sum("support_load").cast("decimal(33,2)").alias("support_load"),
    ]


def company_trailing_year(fact: DataFrame, as_of: date) -> DataFrame:
    """Return each company's industry and its trailing twelve-month revenue and load."""
    trailing_year = fact.filter(in_trailing_months("metric_month", as_of, 12))
    return trailing_year.groupBy("company_id", "industry").agg(*sum_revenue_and_load())


def paying_year(fact: DataFrame, as_of: date) -> DataFrame:
    """Return trailing twelve-month totals for companies with positive revenue in that period."""
    return (
        fact.filter(in_trailing_months("metric_month", as_of, 12))
        .groupBy("company_id")
        .agg(
            *sum_revenue_and_load(), F.sum("priority_tickets").alias("priority_tickets")
        )
        .filter(is_paid())
    )
