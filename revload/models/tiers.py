"""Support tier recommendations for paying accounts, based on support load and revenue."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import first_of_month, in_trailing_months
from revload.functions.ratios import TOXIC_THRESHOLD, ratio, safe_divide
from revload.reports.fact import sum_revenue_and_load
from revload.sources.scratch import materialize

# Minimum ``engagement`` for a company to count as engaged.
ENGAGEMENT_THRESHOLD = 0.6
# A company is at risk if its churn probability reaches this multiple of the paying-company mean.
AT_RISK_THRESHOLD = 1.5


def recommend(
    fact_df: DataFrame,
    churn_scores_df: DataFrame,
    as_of: date,
    threshold: Decimal = TOXIC_THRESHOLD,
    use: DataFrame | None = None,
) -> DataFrame:
    """Return a ``recommendation`` and ``reason`` for each company paying in the current month.

    Support load and revenue cover the trailing twelve months. ``engagement`` is seat utilization
    over the trailing three months, taken from the engagement fact ``use``. For companies without
    usage data it falls back to annual revenue divided by twelve times peak MRR. Charging an
    at-risk account more is likely to make it churn, so its support cost is reduced instead, unless
    the account is large enough to justify renegotiating.
    """
    current_scores_df = churn_scores_df.filter(
        F.col("metric_month") == first_of_month(as_of)
    )
    mrr = F.col("mrr")
    load = F.col("support_load")
    risk = F.col("churn_probability")
    accounts_df = materialize(
        fact_df.filter(in_trailing_months("metric_month", as_of, 12))
        .groupBy("company_id", "company_name", "industry")
        .agg(
            *sum_revenue_and_load(),
            safe_divide(F.sum("support_load_score"), F.sum("mrr")).alias("load_ratio"),
            F.greatest(ratio(F.sum("mrr"), F.max("mrr") * 12), F.lit(0.0)).alias(
                "engagement"
            ),
        )
        .join(current_scores_df.select("company_id", risk), "company_id")
    )
    if use is not None:
        accounts_df = _with_seat_utilization(accounts_df, use, as_of)
    means = accounts_df.agg(F.avg(mrr), F.avg(load), F.avg(risk)).first()
    mean_mrr, mean_load, mean_risk = map(F.lit, means)

    is_costly = (load > 0) & (load > mrr * F.lit(threshold))
    is_engaged = F.col("engagement") >= ENGAGEMENT_THRESHOLD
    is_at_risk = risk >= mean_risk * AT_RISK_THRESHOLD
    is_large = mrr >= mean_mrr
    rules = [
        (
            is_costly & is_engaged & ~is_at_risk,
            "premium_support",
            "costly but committed",
        ),
        (is_costly & is_large, "renegotiate_contract", "costly and large"),
        (
            is_costly & is_at_risk,
            "lower_touch_plan",
            "costly, small and likely to leave",
        ),
        (is_costly, "renegotiate_contract", "costly and little engaged"),
        (
            is_large & (load > mean_load),
            "premium_support",
            "large and a steady user of support",
        ),
        (F.lit(True), "basic_support", "load in line with revenue"),
    ]
    rule_exprs = [
        F.when(
            condition,
            F.struct(
                F.lit(tier).alias("recommendation"), F.lit(reason).alias("reason")
            ),
        )
        for condition, tier, reason in rules
    ]
    return accounts_df.withColumn("advice", F.coalesce(*rule_exprs)).select(
        *accounts_df.columns, "advice.*"
    )


def _with_seat_utilization(
    accounts_df: DataFrame, engagement_df: DataFrame, as_of: date
) -> DataFrame:
    utilization_df = (
        engagement_df.filter(in_trailing_months("metric_month", as_of, 3))
        .groupBy("company_id")
        .agg(ratio(F.sum("active_seats"), F.sum("seats")).alias("active_share"))
    )
    return (
        accounts_df.join(utilization_df, "company_id", "left")
        .withColumn("engagement", F.coalesce("active_share", "engagement"))
        .drop("active_share")
    )
