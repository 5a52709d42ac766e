"""Silver and gold as unmaterialized queries over a directory of full dumps, for ad hoc analysis.

Catalyst prunes whatever a query does not need: a report that ignores priorities never reads or
parses the telemetry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revload.plans import gold, silver
from revload.plans.silver import Silver
from revload.schemas import COMPANIES, SUBSCRIPTIONS, TICKETS
from revload.sources.extracts import DUMP_DATE, Feeds, read_all_dumps, read_dump


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_companies(read_dump(spark, data_dir, COMPANIES))


def load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_subscriptions(read_dump(spark, data_dir, SUBSCRIPTIONS))


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_tickets(read_dump(spark, data_dir, TICKETS))


def load_silver(spark: SparkSession, data_dir: str) -> Silver:
    return silver.derive_layer(read_all_dumps(spark, data_dir), DUMP_DATE)


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.build_fact(load_silver(spark, data_dir), DUMP_DATE)


def load_revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with an empty tickets feed, for revenue-only queries."""
    empty_tickets_df = spark.range(0).select(
        *[
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in TICKETS.schema
        ]
    )
    raw_feeds = Feeds(
        read_dump(spark, data_dir, COMPANIES),
        read_dump(spark, data_dir, SUBSCRIPTIONS),
        empty_tickets_df,
    )
    return gold.build_fact(silver.derive_layer(raw_feeds, DUMP_DATE), DUMP_DATE)
