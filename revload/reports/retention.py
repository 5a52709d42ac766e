"""Reports on churn, MRR movements, revenue retention and customer lifetime value."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import first_of_month, month_number
from revload.functions.ratios import (
    TOXIC_THRESHOLD,
    UNIT_COST,
    is_toxic,
    null_to_zero,
    ratio,
    total,
)
from revload.reports.fact import (
    company_month_window,
    elapsed_months,
    first_paid_month,
    is_paid,
    sum_revenue_and_load,
)

CHURN_HORIZON_MONTHS = 3


def has_churned() -> Column:
    """Return a window expression for whether the company is not paying three months later.

    It is also true if the calendar ends before that month.
    """
    return ~F.lead(is_paid(), CHURN_HORIZON_MONTHS, False).over(company_month_window())


def churn_by_warning_sign(
    fact: DataFrame, as_of: date, threshold: Decimal = TOXIC_THRESHOLD
) -> DataFrame:
    """Compute the churn rate following paid months, by industry, spike flag and toxicity."""
    outcome_known = F.col("metric_month") <= first_of_month(
        as_of, -CHURN_HORIZON_MONTHS
    )
    return (
        fact.withColumn("has_churned", has_churned())
        .filter(is_paid() & outcome_known)
        .groupBy(
            "industry",
            F.col("high_priority_mom_spike_flag").alias("spiked"),
            is_toxic(F.col("support_load_score"), F.col("mrr"), threshold).alias(
                "toxic"
            ),
        )
        .agg(
            F.count("*").alias("company_months"),
            F.count_if("has_churned").alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("company_months"))
    )


def revenue_bridge(fact: DataFrame, as_of: date) -> DataFrame:
    """Build each industry's monthly opening-to-closing MRR bridge. Negative MRR counts as 0."""
    current_mrr = F.col("paid")
    prior_mrr = F.col("paid_before")
    is_first_paid = F.count_if(is_paid()).over(company_month_window()) == 1
    return (
        elapsed_months(fact, as_of)
        .withColumn("paid", _paid_amount())
        .withColumns(
            {
                "paid_before": null_to_zero(
                    F.lag(current_mrr).over(company_month_window())
                ),
                "is_new": is_first_paid,
            }
        )
        .groupBy("industry", "metric_month")
        .agg(
            total(prior_mrr).alias("opening_mrr"),
            total(current_mrr, (prior_mrr == 0) & F.col("is_new")).alias("new_mrr"),
            total(current_mrr, (prior_mrr == 0) & ~F.col("is_new")).alias(
                "reactivated_mrr"
            ),
            _sum_excess(current_mrr, prior_mrr).alias("expansion_mrr"),
            _sum_excess(prior_mrr, current_mrr).alias("contraction_mrr"),
            total(prior_mrr, current_mrr == 0).alias("churned_mrr"),
            total(current_mrr).alias("closing_mrr"),
        )
    )


def yearly_retention(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute revenue retention per industry and month for companies that paid a year earlier.

    Net retention includes expansion; gross retention caps each company at its prior-year MRR.
    """
    current_mrr = F.col("paid")
    prior_year_mrr = F.col("paid_earlier")
    base_mrr = F.sum("paid_earlier")
    return (
        elapsed_months(fact, as_of)
        .withColumn("paid", _paid_amount())
        .withColumn("paid_earlier", F.lag(current_mrr, 12).over(company_month_window()))
        .filter(prior_year_mrr > 0)
        .groupBy("industry", "metric_month")
        .agg(
            F.count("*").alias("base_companies"),
            F.count_if(current_mrr > 0).alias("retained_companies"),
            base_mrr.alias("base_mrr"),
            ratio(F.sum(current_mrr), base_mrr).alias("net_retention"),
            ratio(F.sum(F.least(current_mrr, prior_year_mrr)), base_mrr).alias(
                "gross_retention"
            ),
        )
    )


def cohorts(fact: DataFrame, as_of: date) -> DataFrame:
    """Group companies into cohorts by first paid month and track their monthly revenue and load."""
    cohort_age = month_number("metric_month") - month_number("cohort_month")
    starting_mrr = F.first("mrr").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        elapsed_months(fact, as_of)
        .withColumn("cohort_month", first_paid_month())
        .filter(F.col("metric_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_paid()).alias("paying_companies"),
            *sum_revenue_and_load(),
        )
        .withColumn("revenue_retention", ratio(F.col("mrr"), starting_mrr))
    )


def lifetime_value(
    fact: DataFrame, as_of: date, unit_cost: Decimal = UNIT_COST
) -> DataFrame:
    """Estimate the lifetime value of a new customer by industry and tenure month.

    A lifetime is a company's first streak of consecutive paid months. ``survival`` is the
    Kaplan-Meier probability of reaching a given ``tenure``. A lifetime whose next month is not yet
    known is right-censored and counts as neither churned nor retained. Each month's mean revenue
    and cost are weighted by the survival probability.
    """
    tenure = F.count_if(is_paid()).over(company_month_window())
    months_since_first = (
        month_number("metric_month") - month_number(first_paid_month()) + 1
    )
    tenure_window = Window.partitionBy("industry").orderBy("tenure")
    retention_rate = 1 - ratio(F.col("churned"), F.col("observed"))
    survival = F.product(retention_rate).over(
        tenure_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    revenue, cost = (
        F.sum(F.col("survival") * F.col(metric)).over(tenure_window)
        for metric in ("revenue", "cost")
    )
    return (
        elapsed_months(fact, as_of)
        .withColumns(
            {
                "tenure": tenure.cast("int"),
                "is_unbroken": tenure == months_since_first,
                "pays_next": F.lead(is_paid()).over(company_month_window()),
            }
        )
        .filter(is_paid() & F.col("is_unbroken"))
        .groupBy("industry", "tenure")
        .agg(
            F.count("*").alias("companies"),
            F.count("pays_next").alias("observed"),
            F.count_if(~F.col("pays_next")).alias("churned"),
            ratio(F.sum("mrr"), F.count("*")).alias("revenue"),
            ratio(F.sum("support_load_score") * F.lit(unit_cost), F.count("*")).alias(
                "cost"
            ),
        )
        .withColumn("survival", F.coalesce(survival, F.lit(1.0)))
        .withColumns({"expected_revenue": revenue, "expected_support_cost": cost})
        .withColumn(
            "lifetime_value", F.col("expected_revenue") - F.col("expected_support_cost")
        )
        .drop("revenue", "cost")
    )


def _paid_amount() -> Column:
    return null_to_zero(F.when(is_paid(), F.col("mrr")))


def _sum_excess(amount: Column, baseline: Column) -> Column:
    """Sum ``amount - baseline`` over rows where ``amount > baseline > 0``."""
    return total(amount - baseline, (baseline > 0) & (amount > baseline)).cast(
        "decimal(30,2)"
    )
