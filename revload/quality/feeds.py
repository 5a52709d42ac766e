"""Profile the change feeds before they are merged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import utc_day
from revload.functions.ratios import total
from revload.operators.stacking import union_with_label
from revload.schemas import ENTITIES, SUBSCRIPTIONS, Entity
from revload.sources.extracts import Feeds


def summarize_feeds(raw: Feeds, changes: Feeds, as_of: date) -> DataFrame:
    """Count redelivered rows and new, backdated and out-of-order records per feed.

    A backdated record is missing from the ``as_of`` dumps but dated on or before ``as_of``, so it
    restates reported figures. A record is out of order if its highest ``change_id`` does not have
    the latest ``changed_at``.
    """
    return union_with_label(
        "feed",
        {
            entity.changes_table: _summarize_feed(entity, dump, feed, as_of)
            for entity, dump, feed in zip(ENTITIES, raw, changes)
        },
    )


def _summarize_feed(
    entity: Entity, dump: DataFrame, feed: DataFrame, as_of: date
) -> DataFrame:
    record_date = (
        F.col("start_date") if entity == SUBSCRIPTIONS else utc_day("created_at")
    )
    record_stats = (
        feed.groupBy(entity.key, "change_id", "changed_at", record_date.alias("dated"))
        .count()
        .groupBy(entity.key)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("changes"),
            F.max_by("dated", "change_id").alias("dated"),
            (F.max_by("changed_at", "change_id") < F.max("changed_at")).alias(
                "out_of_order"
            ),
        )
    )
    existing_keys = dump.select(entity.key).distinct().withColumn("known", F.lit(True))
    is_new = F.col("known").isNull()
    return record_stats.join(existing_keys, entity.key, "left").agg(
        total("rows").alias("row_count"),
        total(F.col("rows") - F.col("changes")).alias("resent_rows"),
        F.count("*").alias("records"),
        F.count_if(is_new).alias("new_records"),
        F.count_if(is_new & (F.col("dated") <= as_of)).alias("backdated_records"),
        F.count_if("out_of_order").alias("out_of_order_records"),
    )
