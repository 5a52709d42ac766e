"""Industry-level reports on whether support load is sustainable relative to revenue.

Industries are grouped by exact label. Companies without an industry form a separate group.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import first_of_month, in_trailing_months
from revload.functions.ordering import sort_key
from revload.functions.ratios import (
    TOXIC_THRESHOLD,
    UNIT_COST,
    exact_ratio,
    growth,
    is_diverging,
    is_toxic,
    ratio,
    safe_divide,
)
from revload.operators.ranking import top_n
from revload.plans.gold import LEGACY_RULES, build_fact
from revload.plans.silver import Silver
from revload.reports.fact import (
    company_trailing_year,
    has_revenue_and_load,
    sum_revenue_and_load,
    reaggregate_revenue_and_load,
)

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 5_000


def most_expensive(
    fact: DataFrame, n: int = 5, by: str = "industry", loaded_only: bool = True
) -> DataFrame:
    """Return the top ``n`` industries, or other segments, by load-to-revenue ratio.

    If ``loaded_only`` is true, only company-months with both revenue and load are included.
    """
    totals = (
        (fact.filter(has_revenue_and_load()) if loaded_only else fact)
        .groupBy(by)
        .agg(*sum_revenue_and_load())
    )
    return top_n(totals, _expense_ratio_sort_key(by), n, "ratio_rank").select(
        "ratio_rank", by, _expense_ratio()
    )


def ratio_by_basis(silver: Silver, as_of: date) -> DataFrame:
    """Rank all industries under three month filters to show how the filter affects the ranking.

    The bases are ``all`` (every month), ``loaded`` (months with revenue and load) and ``as_coded``
    (loaded months retained by the legacy rules). The rules affect neither revenue nor load, so all
    three are computed from a single fact table.
    """
    fact = build_fact(silver, as_of, replace(LEGACY_RULES, keep_falling_months=True))
    basis_filters = {
        "all": F.lit(True),
        "loaded": has_revenue_and_load(),
        "as_coded": has_revenue_and_load()
        & (F.col("high_priority_mom_pct_spike") >= 0),
    }
    basis_totals = [
        F.struct(
            F.lit(name).alias("basis"),
            F.bool_or(condition).alias("met"),
            *sum_revenue_and_load(condition),
        )
        for name, condition in basis_filters.items()
    ]
    rank = F.row_number().over(
        Window.partitionBy("basis").orderBy(_expense_ratio_sort_key("industry"))
    )
    return (
        fact.groupBy("industry")
        .agg(F.array(*basis_totals).alias("sums"))
        .select("industry", F.inline("sums"))
        .filter("met")
        .select("basis", "industry", "mrr", "support_load", _expense_ratio())
        .withColumn("ratio_rank", rank)
    )


def toxic_years(
    fact: DataFrame,
    threshold: Decimal = TOXIC_THRESHOLD,
    unit_cost: Decimal = UNIT_COST,
    by: str = "industry",
) -> DataFrame:
    """Flag segment-years where load priced at ``unit_cost`` exceeds ``threshold`` of revenue."""
    mrr = F.col("mrr")
    cost = F.col("support_load") * F.lit(unit_cost)
    return (
        fact.filter(has_revenue_and_load())
        .groupBy("company_id", by, F.year("metric_month").alias("year"))
        .agg(*sum_revenue_and_load())
        .groupBy(by, "year")
        .agg(F.count("*").alias("companies"), *reaggregate_revenue_and_load())
        .select(
            by,
            "year",
            "companies",
            mrr,
            cost.cast("decimal(33,2)").alias("support_cost"),
            safe_divide(cost, mrr).alias("cost_ratio"),
            is_toxic(cost, mrr, threshold).alias("is_toxic"),
        )
    )


def monthly_divergence(fact: DataFrame) -> DataFrame:
    """Compute month-over-month revenue and load growth per industry.

    A month is flagged as diverging when revenue grows and load grows at least twice as fast.
    """
    industry_window = Window.partitionBy("industry").orderBy("metric_month")
    prior_columns = {
        f"prior_{name}": F.lag(name).over(industry_window)
        for name in ("mrr", "support_load")
    }
    return (
        fact.groupBy("industry", "metric_month")
        .agg(*sum_revenue_and_load())
        .withColumns(prior_columns)
        .select(
            "industry",
            "metric_month",
            "mrr",
            "support_load",
            *_growth_rates(),
            _diverges().alias("diverging"),
        )
    )


def scorecard(
    fact: DataFrame, as_of: date, threshold: Decimal = TOXIC_THRESHOLD
) -> DataFrame:
    """Compare each industry's trailing year with the prior year and classify its sustainability."""
    in_trailing_year = in_trailing_months("metric_month", as_of, 12)
    in_prior_year = in_trailing_months("metric_month", first_of_month(as_of, -12), 12)
    mrr, load = F.col("mrr"), F.col("support_load")
    verdict = (
        F.when(mrr <= 0, "no_revenue")
        .when(is_toxic(load, mrr, threshold), "toxic")
        .when(_diverges(), "diverging")
        .otherwise("sustainable")
    )
    return (
        fact.groupBy("industry")
        .agg(
            *sum_revenue_and_load(in_trailing_year),
            *sum_revenue_and_load(in_prior_year, prefix="prior_"),
        )
        .select(
            "industry",
            mrr,
            load,
            safe_divide(load, mrr).alias("load_ratio"),
            *_growth_rates(),
            verdict.alias("verdict"),
        )
    )


def highest_load_account(
    fact: DataFrame, as_of: date, threshold: Decimal = TOXIC_THRESHOLD
) -> DataFrame:
    """Compute each industry's trailing-year load ratio with and without its highest-load company.

    ``decides_verdict`` is true when excluding that company flips the industry's toxic status,
    which points to a single account rather than an industry-wide pattern.
    """
    mrr, load = F.col("mrr"), F.col("support_load")
    top_account = F.min_by(
        F.struct("company_id", mrr, load), sort_key(-load, "company_id")
    )
    other_mrr = mrr - F.col("heaviest.mrr")
    other_load = load - F.col("heaviest.support_load")
    changes_verdict = is_toxic(load, mrr, threshold) != is_toxic(
        other_load, other_mrr, threshold
    )
    return (
        company_trailing_year(fact, as_of)
        .groupBy("industry")
        .agg(top_account.alias("heaviest"), *reaggregate_revenue_and_load())
        .select(
            "industry",
            "heaviest.company_id",
            safe_divide(F.col("heaviest.support_load"), load).alias("load_share"),
            safe_divide(load, mrr).alias("load_ratio"),
            safe_divide(other_load, other_mrr).alias("ratio_without"),
            changes_verdict.alias("decides_verdict"),
        )
    )


def toxic_score_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate each industry's p50, p90 and p99 toxic scores, to help calibrate the threshold."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    score = ratio(F.col("support_load_score"), F.col("mrr")) * 100
    estimates = F.percentile_approx(score, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        fact.filter(has_revenue_and_load())
        .groupBy("industry")
        .agg(
            F.count("*").alias("company_months"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _expense_ratio() -> Column:
    return ratio(F.col("support_load"), F.col("mrr")).alias("expense_ratio")


def _expense_ratio_sort_key(segment_col: str) -> Column:
    return sort_key(exact_ratio(-F.col("support_load"), F.col("mrr")), segment_col)


def _growth_rates() -> list[Column]:
    return [
        growth(F.col("mrr"), F.col("prior_mrr")).alias("mrr_growth"),
        growth(F.col("support_load"), F.col("prior_support_load")).alias("load_growth"),
    ]


def _diverges() -> Column:
    return is_diverging(
        F.col("mrr"),
        F.col("prior_mrr"),
        F.col("support_load"),
        F.col("prior_support_load"),
    )
