"""Per-industry forecasts extrapolated from historical trends."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import (
    first_of_month,
    in_trailing_months,
    month_number,
    month_start,
    date_to_month_number,
)
from revload.functions.ratios import TOXIC_THRESHOLD, is_toxic, ratio, total
from revload.reports.fact import (
    company_month_window,
    elapsed_months,
    is_paid,
    sum_revenue_and_load,
)

STATES = ("healthy", "toxic", "lapsed")


def health_outlook(
    fact: DataFrame, as_of: date, months: int = 12, threshold: Decimal = TOXIC_THRESHOLD
) -> DataFrame:
    """Forecast the expected number of healthy, toxic and lapsed customers per month.

    Fits a Markov chain per industry from all monthly transitions since each company's first
    payment. The 3 x 3 transition matrix fits in one row, so one expression computes all steps.
    """
    health = (
        F.when(~is_paid(), "lapsed")
        .when(is_toxic(F.col("support_load_score"), F.col("mrr"), threshold), "toxic")
        .otherwise("healthy")
    )
    state = F.col("state")
    next_state = F.col("next_state")
    is_current = F.col("metric_month") == first_of_month(as_of)

    def transition_prob(source: str, target: str) -> Column:
        transition_count = F.count_if((state == source) & (next_state == target))
        source_count = F.count_if((state == source) & next_state.isNotNull())
        return F.coalesce(
            ratio(transition_count, source_count), F.lit(float(source == target))
        )

    def apply_transition(counts: Column, _: Column) -> Column:
        return F.transform(
            "inflows",
            lambda probs: sum(counts[i] * probs[i] for i in range(len(STATES))),
        )

    current_counts = [
        F.count_if(is_current & (state == name)).cast("double") for name in STATES
    ]
    matrix = [
        F.array(*[transition_prob(source, target) for source in STATES])
        for target in STATES
    ]
    expected_counts = F.aggregate(
        F.sequence(F.lit(1), "months_ahead"), "today", apply_transition
    )
    return (
        elapsed_months(fact, as_of)
        .withColumn("state", health)
        .withColumns(
            {
                "next_state": F.lead(state).over(company_month_window()),
                "has_paid": F.bool_or(is_paid()).over(company_month_window()),
            }
        )
        .filter("has_paid")
        .groupBy("industry")
        .agg(F.array(*current_counts).alias("today"), F.array(*matrix).alias("inflows"))
        .filter(F.array_max("today") > 0)
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .select(
            "industry",
            "months_ahead",
            F.explode(F.map_from_arrays(F.lit(list(STATES)), expected_counts)).alias(
                "state", "expected_companies"
            ),
        )
    )


def forecast_trends(
    fact: DataFrame,
    as_of: date,
    history: int = 24,
    months: int = 6,
    threshold: Decimal = TOXIC_THRESHOLD,
) -> DataFrame:
    """Forecast revenue and load ``months`` ahead from a least-squares fit to ``history`` months.

    With ``t`` measured in half months from the midpoint of the ``n`` months, the linear trend is
    ``(sum(y) * (n * n - 1) + 3 * t * sum(t * y)) / (n ** 3 - n)``. The numerator is an exact
    decimal, and months missing from the calendar count as 0 without needing a row.
    """
    midpoint = 2 * date_to_month_number(as_of) - (history - 1)
    t = 2 * F.col("month") - midpoint
    measures = ("mrr", "support_load")
    forecast_months = F.sequence(
        F.lit(date_to_month_number(as_of) + 1),
        F.lit(date_to_month_number(as_of) + months),
    )
    scaled_mrr, scaled_load = (
        F.greatest(
            F.col(y) * (history**2 - 1) + F.col(f"{y}_moment") * (3 * t), F.lit(0)
        )
        for y in measures
    )
    scale = F.lit(history**3 - history)
    return (
        fact.groupBy("industry", month_number("metric_month").alias("month"))
        .agg(*sum_revenue_and_load(in_trailing_months("metric_month", as_of, history)))
        .groupBy("industry")
        .agg(
            *[total(y).alias(y) for y in measures],
            *[total(F.col(y) * t).alias(f"{y}_moment") for y in measures],
        )
        .withColumn("month", F.explode(forecast_months))
        .select(
            "industry",
            month_start(F.col("month")).alias("forecast_month"),
            ratio(scaled_mrr, scale).alias("forecast_mrr"),
            ratio(scaled_load, scale).alias("forecast_load"),
            is_toxic(scaled_load, scaled_mrr, threshold).alias("forecast_toxic"),
        )
    )
