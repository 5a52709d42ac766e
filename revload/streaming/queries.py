"""Named queries that replay an extract through a streaming job and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from revload.plans.dumps import load_companies, load_subscriptions
from revload.schemas import SUBSCRIPTIONS, TICKETS
from revload.sources.extracts import CHANGES_DATE, DUMP_DATE, read_changes, read_dump
from revload.sources.lakehouse import Lakehouse
from revload.streaming import tickets
from revload.streaming.inbox import replay
from revload.streaming.revenue import MonthlyRevenue


def stream_silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver ticket table, with each ticket written exactly once across a restart."""
    return (
        _replay_tickets(spark, data_dir, tickets.keep_silver_tickets)
        .silver(TICKETS.name)
        .read()
    )


def stream_support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly support load, updated as tickets arrive in any order."""
    lake = _replay_tickets(spark, data_dir, tickets.keep_support_metrics)
    return tickets.support_metrics_table(lake).read()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-priority spike alerts still active after all tickets are processed."""
    return tickets.spike_alerts(
        _replay_tickets(spark, data_dir, tickets.keep_spike_alerts)
    ).read()


def stream_toxic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for company-months whose support load exceeds 30 percent of revenue."""
    job = partial(
        tickets.keep_toxic_alerts,
        companies=load_companies(spark, data_dir),
        subscriptions=load_subscriptions(spark, data_dir),
        as_of=DUMP_DATE,
    )
    return tickets.toxic_alerts_table(_replay_tickets(spark, data_dir, job)).read()


def stream_ticket_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's latest state from a feed with duplicate and out-of-order changes."""
    lake = Lakehouse.scratch(spark)
    replay(
        read_changes(spark, data_dir, TICKETS),
        partial(tickets.keep_ticket_states, lake),
    )
    return tickets.ticket_states_table(lake).read()


def stream_current_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current month's MRR per company, updated from the billing change feed."""
    revenue = MonthlyRevenue(Lakehouse.scratch(spark), CHANGES_DATE)
    job = partial(revenue.keep_current, load_subscriptions(spark, data_dir))
    replay(read_changes(spark, data_dir, SUBSCRIPTIONS), job)
    return revenue.totals.read()


def _replay_tickets(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Lakehouse, DataFrame], DataStreamWriter],
) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    replay(read_dump(spark, data_dir, TICKETS), partial(job, lake))
    return lake
