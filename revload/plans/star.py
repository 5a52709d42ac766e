"""Star schema for reporting tools: two dimensions and a fact table of keys and measures."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.operators.joins import lookup_join
from revload.plans.silver import Silver
from revload.schemas import COMPANIES
from revload.sources.lakehouse import BucketSpec, Lakehouse


class StarSchema(NamedTuple):
    """The three gold tables of the star schema. Field names match the table names."""

    dim_company: DataFrame
    dim_month: DataFrame
    fact_company_month: DataFrame


def publish_star(
    lake: Lakehouse,
    silver: Silver,
    fact: DataFrame,
    bucket_spec: BucketSpec | None = None,
) -> dict[str, int]:
    """Write the star schema from a fact table and its silver inputs, and return the row counts.

    ``bucket_spec`` applies to both the fact and company tables, so they join without a shuffle.
    """
    star = StarSchema(
        silver.companies.select(*COMPANIES.columns),
        silver.calendar.select(
            F.col("months").alias("metric_month"),
            "year",
            F.quarter("months").alias("quarter"),
        ),
        fact.drop("company_name", "industry"),
    )
    return {
        name: lake.gold(name)
        .overwrite(df, None if df is star.dim_month else bucket_spec)
        .rows
        for name, df in star._asdict().items()
    }


def read_star(lake: Lakehouse) -> StarSchema:
    return StarSchema(*(lake.gold(name).read() for name in StarSchema._fields))


def industry_rollup(star: StarSchema) -> DataFrame:
    """Roll up measures by industry, year and quarter; ``level`` gives the aggregation level.

    Each company is flagged in its first paying quarter, per year and overall. This makes the
    distinct company count additive, so subtotals are computed from a few rows per industry.
    """
    prior_quarters_window = (
        Window.partitionBy("company_id")
        .orderBy("year", "quarter")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_paying = F.col("paying")
    year = F.col("year")
    last_paid_year = F.col("paid_before")
    measure_types = {
        "mrr": "decimal(30,2)",
        "support_load": "decimal(33,2)",
        "priority_tickets": "bigint",
        "spike_months": "bigint",
    }
    sums = [
        F.sum(name).cast(dtype).alias(name) for name, dtype in measure_types.items()
    ]
    quarterly_totals = (
        _aggregate_company_quarters(star)
        .withColumn(
            "paid_before", F.max(F.when(is_paying, year)).over(prior_quarters_window)
        )
        .join(star.dim_company.select("company_id", "industry"), "company_id")
        .groupBy("industry", "year", "quarter")
        .agg(
            *sums,
            F.count_if(is_paying).alias("paying"),
            F.count_if(is_paying & ~last_paid_year.eqNullSafe(year)).alias(
                "first_in_year"
            ),
            F.count_if(is_paying & last_paid_year.isNull()).alias("first_of_all"),
        )
    )
    by_quarter = F.grouping("quarter") == 0
    by_year = F.grouping("year") == 0
    level = (
        F.when(by_quarter, "quarter")
        .when(by_year, "year")
        .when(F.grouping("industry") == 0, "industry")
        .otherwise("total")
    )
    company_count = (
        F.when(by_quarter, F.sum("paying"))
        .when(by_year, F.sum("first_in_year"))
        .otherwise(F.sum("first_of_all"))
    )
    return (
        quarterly_totals.rollup("industry", "year", "quarter")
        .agg(level.alias("level"), company_count.alias("paying_companies"), *sums)
        .select(
            "level",
            "industry",
            "year",
            "quarter",
            "mrr",
            "support_load",
            "priority_tickets",
            "paying_companies",
            "spike_months",
        )
    )


def _aggregate_company_quarters(star: StarSchema) -> DataFrame:
    return (
        lookup_join(star.fact_company_month, star.dim_month, ["metric_month"], "inner")
        .groupBy("company_id", "year", "quarter")
        .agg(
            F.sum("mrr").alias("mrr"),
            F.sum("support_load_score").alias("support_load"),
            F.sum("priority_tickets").alias("priority_tickets"),
            F.bool_or(F.col("mrr") > 0).alias("paying"),
            F.count_if("high_priority_mom_spike_flag").alias("spike_months"),
        )
    )
