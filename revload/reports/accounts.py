"""Account-level reports comparing support load with revenue."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import first_of_month, month_number
from revload.functions.ordering import sort_key
from revload.functions.ratios import (
    TOXIC_THRESHOLD,
    exact_ratio,
    is_toxic,
    ratio,
    rounded_percent,
    total,
)
from revload.operators.ranking import top_n_per_key, with_cumulative_sums
from revload.plans.measures import coverage_spans
from revload.reports.fact import (
    company_month_window,
    company_trailing_year,
    elapsed_months,
    first_paid_month,
    has_revenue_and_load,
    is_paid,
    paying_year,
    sum_revenue_and_load,
    reaggregate_revenue_and_load,
)

CANDIDATE_THRESHOLDS = tuple(
    Decimal(percent).scaleb(-2) for percent in range(10, 101, 10)
)


def toxic_scores(fact: DataFrame) -> DataFrame:
    """Return support load as a percentage of revenue for each company-month that has both."""
    score = rounded_percent(F.col("support_load_score"), F.col("mrr"))
    return fact.filter(has_revenue_and_load()).select(
        "company_id",
        "company_name",
        "industry",
        "metric_month",
        score.alias("toxic_score"),
    )


def toxic_runs(
    fact: DataFrame, as_of: date, threshold: Decimal = TOXIC_THRESHOLD
) -> DataFrame:
    """Find each company's streaks of toxic months, to separate persistent from one-off problems."""
    # Gaps and islands: month number minus row number is constant within a streak.
    streak_id = month_number("metric_month") - F.row_number().over(
        company_month_window()
    )
    return (
        elapsed_months(fact, as_of)
        .filter(is_toxic(F.col("support_load_score"), F.col("mrr"), threshold))
        .withColumn("run", streak_id)
        .groupBy("company_id", "run")
        .agg(
            F.min("metric_month").alias("first_month"),
            F.max("metric_month").alias("last_month"),
            F.count("*").cast("int").alias("streak_months"),
            *sum_revenue_and_load(),
        )
        .drop("run")
        .withColumn("ongoing", F.col("last_month") == first_of_month(as_of))
    )


def rolling_toxicity(
    fact: DataFrame, as_of: date, threshold: Decimal = TOXIC_THRESHOLD
) -> DataFrame:
    """Compute the rolling three-month load-to-revenue ratio and flag newly toxic accounts."""
    rolling_window = company_month_window().rowsBetween(-2, 0)
    mrr = F.col("mrr_3m")
    load = F.col("load_3m")
    toxic = F.col("is_toxic")
    return (
        elapsed_months(fact, as_of)
        .select(
            "company_id",
            "metric_month",
            F.sum("mrr").over(rolling_window).alias("mrr_3m"),
            F.sum("support_load_score").over(rolling_window).alias("load_3m"),
        )
        .withColumns(
            {"load_ratio": ratio(load, mrr), "is_toxic": is_toxic(load, mrr, threshold)}
        )
        .withColumn(
            "newly_toxic",
            toxic & ~F.lag(toxic, default=False).over(company_month_window()),
        )
        .filter(mrr > 0)
    )


def most_expensive(fact: DataFrame, per_industry: int = 5) -> DataFrame:
    """Return each industry's top companies by load-to-revenue ratio, over months that have both."""
    mrr, load = F.col("mrr"), F.col("support_load")
    company_totals = (
        fact.filter(has_revenue_and_load())
        .groupBy("company_id", "company_name", "industry")
        .agg(*sum_revenue_and_load())
        .filter(mrr > 0)
    )
    ratio_desc = sort_key(exact_ratio(-load, mrr), "company_id")
    return top_n_per_key(
        company_totals, ["industry"], ratio_desc, per_industry, "ratio_rank"
    ).select(
        "industry",
        "ratio_rank",
        "company_id",
        "company_name",
        mrr,
        load,
        ratio(load, mrr).alias("expense_ratio"),
    )


def unpaid_load(fact: DataFrame, as_of: date) -> DataFrame:
    """Summarize support load in unpaid months, which ratios exclude, by company and stage."""
    first_paid = F.col("first_paid")
    stage = (
        F.when(first_paid.isNull(), "never_paid")
        .when(F.col("metric_month") < first_paid, "before_first_payment")
        .otherwise("lapsed")
    )
    return (
        elapsed_months(fact, as_of)
        .withColumn("first_paid", first_paid_month())
        .filter(~is_paid() & (F.col("support_load_score") != 0))
        .groupBy("company_id", stage.alias("stage"), "industry")
        .agg(
            F.count("*").alias("unpaid_months"),
            F.sum("support_load_score").alias("support_load"),
            F.sum("priority_tickets").alias("priority_tickets"),
            F.max("metric_month").alias("last_month"),
        )
    )


def threshold_sweep(
    fact: DataFrame, as_of: date, thresholds: Sequence[Decimal] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count trailing-year toxic accounts per threshold, with their share of revenue and load."""
    mrr, load = F.col("mrr"), F.col("support_load")

    def summarize_threshold(threshold: Decimal) -> Column:
        toxic = is_toxic(load, mrr, threshold)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count("*").alias("companies"),
            F.count_if(toxic).alias("toxic_companies"),
            ratio(total(mrr, toxic), F.sum(mrr)).alias("mrr_share"),
            ratio(total(load, toxic), F.sum(load)).alias("load_share"),
        )

    summaries = F.array(*map(summarize_threshold, thresholds)).alias("outcomes")
    return paying_year(fact, as_of).agg(summaries).select(F.inline("outcomes"))


def expiring(
    fact: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    within_days: int = 90,
    threshold: Decimal = TOXIC_THRESHOLD,
) -> DataFrame:
    """Find paying accounts whose last subscription ends soon, as renewal or repricing candidates.

    ``needed_uplift`` is the fractional price increase that would have kept the trailing year's
    load within ``threshold`` of revenue.
    """
    mrr, load = F.col("mrr"), F.col("support_load")
    days_left = F.max("last").cast("long") - F.unix_date(F.lit(as_of))
    uplift = ratio(load - mrr * F.lit(threshold), mrr * F.lit(threshold))
    return (
        coverage_spans(subscriptions)
        .groupBy("company_id")
        .agg(F.max("end_date").alias("last_day"), days_left.alias("days_left"))
        .filter(F.col("days_left").between(0, within_days))
        .join(paying_year(fact, as_of).drop("priority_tickets"), "company_id")
        .withColumn("needed_uplift", F.greatest(uplift, F.lit(0.0)))
    )


def group_toxicity(
    fact: DataFrame,
    account_groups: DataFrame,
    as_of: date,
    threshold: Decimal = TOXIC_THRESHOLD,
) -> DataFrame:
    """Evaluate the combined trailing-year toxicity of each customer with multiple company IDs.

    An account may appear toxic only because the same customer pays under another ID.
    ``account_groups`` is the output of :func:`revload.quality.keys.find_duplicate_accounts`.
    """
    toxic = is_toxic(F.col("support_load"), F.col("mrr"), threshold)
    return (
        company_trailing_year(fact, as_of)
        .join(account_groups.filter(F.col("group_size") > 1), "company_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(toxic).alias("toxic_accounts"),
            *reaggregate_revenue_and_load(),
        )
        .withColumn("is_toxic", toxic)
    )


def load_concentration(fact: DataFrame, as_of: date) -> DataFrame:
    """Rank all companies by support load, with cumulative shares of total load and revenue."""
    company_totals = fact.groupBy("company_id").agg(
        *sum_revenue_and_load(F.col("metric_month") <= as_of)
    )
    load_desc = [F.desc("support_load"), F.asc("company_id")]
    return with_cumulative_sums(
        company_totals, load_desc, ["support_load", "mrr"]
    ).select(
        "company_id",
        F.col("position").alias("load_rank"),
        "support_load",
        "mrr",
        ratio(F.col("cumulative_support_load"), F.col("total_support_load")).alias(
            "cumulative_load_share"
        ),
        ratio(F.col("cumulative_mrr"), F.col("total_mrr")).alias(
            "cumulative_mrr_share"
        ),
    )
