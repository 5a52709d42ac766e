"""Streaming jobs for help desk tickets and their change feed.

Each ``keep_*`` function returns a writer; the caller sets the trigger and starts it.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from revload.functions.ratios import TOXIC_THRESHOLD, is_toxic, null_to_zero, ratio
from revload.functions.telemetry import is_high_priority
from revload.operators.merge import VERSION_COLUMN
from revload.operators.stacking import union_all
from revload.plans.measures import (
    LOAD_TYPE,
    dated_tickets,
    is_spike,
    mrr_by_month,
    percent_change,
    support_by_month,
)
from revload.plans.silver import clean_tickets
from revload.schemas import TICKETS
from revload.sources.lakehouse import Lakehouse
from revload.streaming.sinks import (
    ACTIVE_COLUMN,
    LiveTable,
    append_to,
    foreach_batch_once,
)


def support_metrics_table(lake: Lakehouse) -> LiveTable:
    return LiveTable(lake.gold("support_metrics"), ["company_id", "ticket_month"])


def spike_alerts(lake: Lakehouse) -> LiveTable:
    return LiveTable(lake.gold("spike_alerts"), ["company_id", "ticket_month"])


def toxic_alerts_table(lake: Lakehouse) -> LiveTable:
    return LiveTable(lake.gold("toxic_alerts"), ["company_id", "metric_month"])


def ticket_states_table(lake: Lakehouse) -> LiveTable:
    return LiveTable(
        lake.silver("ticket_states"), ["ticket_id"], VERSION_COLUMN, summed=("changes",)
    )


def keep_silver_tickets(lake: Lakehouse, raw_tickets: DataFrame) -> DataStreamWriter:
    """Append every incoming ticket to the silver ticket table, exactly once."""
    return append_to(clean_tickets(raw_tickets), lake.silver(TICKETS.name))


def keep_support_metrics(lake: Lakehouse, raw_tickets: DataFrame) -> DataStreamWriter:
    """Maintain monthly ticket counts and load per company, reusing the batch job's aggregation."""
    return support_metrics_table(lake).follow(
        support_by_month(clean_tickets(raw_tickets))
    )


def keep_spike_alerts(lake: Lakehouse, raw_tickets: DataFrame) -> DataStreamWriter:
    """Raise and clear alerts for month-over-month spikes in high-priority tickets.

    A high-priority ticket counts toward its own month and the next month's baseline. Each month's
    state therefore holds both counts, and a late ticket updates both alerts without a lookup.
    """
    month, current, previous = map(
        F.col, ("ticket_month", "priority_tickets", "previous_tickets")
    )
    affected_months = F.posexplode(F.array(month, F.add_months(month, 1)))
    alerts = (
        dated_tickets(clean_tickets(raw_tickets))
        .filter(is_high_priority("priority"))
        .select("company_id", affected_months.alias("as_base", "ticket_month"))
        .groupBy("company_id", "ticket_month")
        .agg(
            F.sum("as_base").alias("previous_tickets"),
            F.sum(1 - F.col("as_base")).alias("priority_tickets"),
        )
        .withColumns(
            {
                "pct_change": percent_change(current, previous),
                ACTIVE_COLUMN: is_spike(current, previous),
            }
        )
    )
    return spike_alerts(lake).follow(alerts)


def keep_toxic_alerts(
    lake: Lakehouse,
    raw_tickets: DataFrame,
    companies: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    threshold: Decimal = TOXIC_THRESHOLD,
) -> DataStreamWriter:
    """Raise and clear alerts for company-months whose load-to-revenue ratio exceeds ``threshold``.

    Revenue and threshold are fixed when the job first starts. Revenue is loaded into the stream's
    state once, as a second source, to avoid scanning the full revenue table in every batch.
    """
    revenue = lake.gold("toxic_alerts_revenue")
    params = {"as_of": as_of.isoformat(), "threshold": str(threshold.normalize())}
    if revenue.state() is None:
        positive_mrr = (
            mrr_by_month(subscriptions, as_of)
            .filter(F.col("mrr") > 0)
            .join(companies, "company_id")
            .select("company_id", "metric_month", "industry", "mrr")
        )
        revenue.overwrite(positive_mrr, **params)
    stored_params = revenue.stored_state().notes
    if stored_params != params:
        raise ValueError(f"these alerts were started with {stored_params}")

    ticket_loads = dated_tickets(raw_tickets).select(
        "company_id",
        F.col("ticket_month").alias("metric_month"),
        (null_to_zero("resolution_time_hours") + 1).alias("load"),
    )
    load = F.col("support_load_score")
    mrr = F.col("mrr")
    alerts = (
        union_all(ticket_loads, revenue.read_stream())
        .groupBy("company_id", "metric_month")
        .agg(
            F.max("industry").alias("industry"),
            F.max("mrr").alias("mrr"),
            F.sum("load").cast(LOAD_TYPE).alias("support_load_score"),
        )
        .filter(mrr.isNotNull() & load.isNotNull())
        .withColumns(
            {
                "load_ratio": ratio(load, mrr),
                ACTIVE_COLUMN: is_toxic(load, mrr, threshold),
            }
        )
    )
    return toxic_alerts_table(lake).follow(alerts)


def keep_ticket_states(lake: Lakehouse, ticket_changes: DataFrame) -> DataStreamWriter:
    """Maintain each ticket's latest state and change count, regardless of arrival order.

    Changes are deduplicated with an aggregation because ``dropDuplicates`` would shuffle all copies
    to one task without partial aggregation. In a stream, ``current_timestamp`` is the batch
    timestamp, so a change is new if all its copies so far have the same timestamp.
    """
    table = ticket_states_table(lake)
    state = F.struct(
        "company_id",
        "created_at",
        "resolution_time_hours",
        "status",
        "priority",
        "changed_at",
    )
    new_changes = (
        clean_tickets(ticket_changes, "change_id", "changed_at")
        .withColumn("arrived", F.current_timestamp())
        .groupBy("ticket_id", "change_id", state.alias("state"))
        .agg((F.min("arrived") == F.max("arrived")).alias("is_new"))
        .filter("is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = batch_df.groupBy("ticket_id").agg(
            F.max_by("state", "change_id").alias("state"),
            F.max("change_id").alias(VERSION_COLUMN),
            F.count("*").alias("changes"),
        )
        table.apply(
            latest.select("ticket_id", "state.*", VERSION_COLUMN, "changes"), batch_id
        )

    return foreach_batch_once(new_changes, table.log, write_batch)
