"""Named forecast and training queries over a folder of extracts. Models use scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from revload.models import churn, hours, priority, projections, segments, tiers
from revload.plans import engagement
from revload.plans.dumps import load_fact, load_silver, load_tickets
from revload.sources.extracts import DUMP_DATE, read_usage
from revload.sources.lakehouse import Lakehouse


def account_health_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast healthy, toxic and lapsed customers per industry over the next twelve months."""
    return projections.health_outlook(load_fact(spark, data_dir), DUMP_DATE)


def industry_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue and support load per industry six months ahead, flagging toxic months."""
    return projections.forecast_trends(load_fact(spark, data_dir), DUMP_DATE)


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying company's three-month churn risk for the current and holdout months."""
    return churn.train(Lakehouse.scratch(spark), load_fact(spark, data_dir), DUMP_DATE)


def priority_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict priorities for tickets that lack one and for the six-month holdout set."""
    return priority.train(
        Lakehouse.scratch(spark), load_tickets(spark, data_dir), DUMP_DATE
    )


def open_ticket_hours_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution hours for unresolved tickets and for the six-month holdout set."""
    return hours.train(
        Lakehouse.scratch(spark), load_tickets(spark, data_dir), DUMP_DATE
    )


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster paying companies into five segments by revenue, support load and urgency."""
    return segments.train(
        Lakehouse.scratch(spark), load_fact(spark, data_dir), DUMP_DATE
    )


def support_tier_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend basic, premium or lower-touch support, or a new contract, per paying company."""
    fact = load_fact(spark, data_dir)
    usage_df = read_usage(spark, data_dir)
    reports_df = engagement.validate_usage_reports(
        usage_df, load_silver(spark, data_dir), DUMP_DATE
    )
    monthly_usage_df = engagement.aggregate_monthly_usage(
        reports_df.filter("reason IS NULL")
    )
    churn_scores_df = churn.train(Lakehouse.scratch(spark), fact, DUMP_DATE)
    return tiers.recommend(fact, churn_scores_df, DUMP_DATE, use=monthly_usage_df)
