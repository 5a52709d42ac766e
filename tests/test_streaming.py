"""Test the streaming jobs batch by batch. Each input batch is processed by a newly started query."""

import os
from decimal import Decimal
from functools import partial

import pytest

from revload.plans.silver import clean_companies
from revload.schemas import SUBSCRIPTIONS, TICKETS
from revload.sources.lakehouse import UnsuitableTableError
from revload.streaming import tickets as jobs
from revload.streaming.inbox import process_available_input, read_inbox, replay
from revload.streaming.revenue import MonthlyRevenue
from revload.streaming.sinks import LiveTable, LostCheckpointError
from tests.books import (
    JULY,
    JUNE,
    change,
    company,
    parse_date,
    dumps,
    make_df,
    subscription,
    ticket,
)
from tests.results import collect_sorted_rows

parametrize_failure_point = pytest.mark.parametrize(
    "after",
    [False, True],
    ids=["stopped before publishing", "stopped after publishing"],
)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_input_and_run(job, schema, *rows):
        inbox = str(tmp_path / "inbox")
        if rows:
            make_df(spark, schema, rows).write.parquet(inbox, mode="append")
        process_available_input(job(read_inbox(spark, inbox, schema)))
        for state_dir in tmp_path.glob("**/_checkpoint/state"):
            assert any(
                state_dir.glob("**/*.changelog")
            ), "the state is not kept in RocksDB"

    return write_input_and_run


def high(created_at, company_id="A"):
    return ticket("T", company_id, created_at, priority="High")


@parametrize_failure_point
def test_tickets_are_written_to_silver_exactly_once(lake, deliver, stopped_at, after):
    ingest = partial(deliver, partial(jobs.keep_silver_tickets, lake), TICKETS.schema)
    ingest(high("2026-05-01"))
    with stopped_at(1, after):
        ingest(high("2026-05-01"), high(None, "B"))
    ingest(high("1970-01-01", "C"))
    silver_df = lake.silver(TICKETS.name).read().select("company_id", "priority")
    assert collect_sorted_rows(silver_df) == [
        ("A", "High"),
        ("A", "High"),
        ("B", "High"),
        ("C", "High"),
    ]


@parametrize_failure_point
def test_late_tickets_update_monthly_metrics_exactly_once(
    lake, deliver, stopped_at, after
):
    ingest = partial(deliver, partial(jobs.keep_support_metrics, lake), TICKETS.schema)
    ingest(high("2023-01-05"), high("2026-05-01"))
    with stopped_at(1, after):
        ingest(ticket("T", "A", "2023-01-31 23:59:59", None))
    ingest(high("2023-01-09"), high(None))
    assert collect_sorted_rows(jobs.support_metrics_table(lake).read()) == [
        ("A", parse_date("2023-01-01"), 3, 2, 5),
        ("A", parse_date("2026-05-01"), 1, 1, 2),
    ]


def test_file_with_old_modification_time_is_ingested(spark, lake, deliver, tmp_path):
    ingest = partial(deliver, partial(jobs.keep_silver_tickets, lake), TICKETS.schema)
    ingest(high("2026-05-01"))
    archive_dir = tmp_path / "inbox/archive"
    make_df(spark, TICKETS.schema, [high("2020-01-01")]).write.parquet(str(archive_dir))
    for file in archive_dir.iterdir():
        os.utime(file, (0, 0))
    ingest()
    assert lake.silver(TICKETS.name).state().rows == 2


def test_spike_alert_is_raised_retracted_and_raised_again(lake, deliver):
    ingest = partial(deliver, partial(jobs.keep_spike_alerts, lake), TICKETS.schema)
    alerts = jobs.spike_alerts(lake)
    december_alert = ("A", parse_date("2025-12-01"), 0, 1, None)

    ingest(*[high("2026-01-10")] * 3)
    assert collect_sorted_rows(alerts.read()) == [
        ("A", parse_date("2026-01-01"), 0, 3, None)
    ]
    ingest(high("2025-12-10"))
    assert collect_sorted_rows(alerts.read()) == [december_alert]
    ingest(high("2026-01-11"))
    assert collect_sorted_rows(alerts.read()) == [
        december_alert,
        ("A", parse_date("2026-01-01"), 1, 4, 300),
    ]


def test_toxic_alert_is_raised_and_retracted_as_load_crosses_threshold(
    spark, lake, deliver
):
    subscription_rows = [
        subscription("S", name, 100, "2026-01-01") for name in ("A", "unknown")
    ]
    sources = dumps(spark, [company("A")], subscription_rows)
    job = partial(
        jobs.keep_toxic_alerts,
        lake,
        companies=clean_companies(sources.companies),
        subscriptions=sources.subscriptions,
    )
    ingest = partial(deliver, partial(job, as_of=JUNE), TICKETS.schema)

    ingest(ticket("T", "A", "2026-02-01", 29), ticket("T", "unknown", "2026-02-01", 99))
    assert collect_sorted_rows(jobs.toxic_alerts_table(lake).read()) == []
    ingest(ticket("T", "A", "2026-02-02", None), ticket("T", "A", "2025-02-01", 99))
    assert collect_sorted_rows(jobs.toxic_alerts_table(lake).read()) == [
        ("A", parse_date("2026-02-01"), "Retail", 100, 31, 0.31)
    ]
    ingest(ticket("T", "A", "2026-02-03", -5))
    assert collect_sorted_rows(jobs.toxic_alerts_table(lake).read()) == []

    with pytest.raises(ValueError, match="2026-06-30"):
        deliver(partial(job, as_of=JULY), TICKETS.schema)
    with pytest.raises(ValueError, match="0.3"):
        deliver(partial(job, as_of=JUNE, threshold=Decimal("0.5")), TICKETS.schema)


@parametrize_failure_point
def test_stale_and_duplicate_changes_do_not_overwrite_ticket(
    lake, deliver, stopped_at, after
):
    ingest = partial(
        deliver, partial(jobs.keep_ticket_states, lake), TICKETS.change_schema
    )
    opened = change(1, ticket("T", "A", "2026-07-01", None, "High", "open"))
    solved = change(2, ticket("T", "A", "2026-07-01", 3, "High"))
    moved = change(9, ticket("T", None, "2026-07-01", 3, None))

    ingest(solved, solved)
    with stopped_at(1, after):
        ingest(moved, solved)
    ingest(opened, moved)

    states_df = jobs.ticket_states_table(lake).read()
    assert collect_sorted_rows(
        states_df.select("company_id", "priority", "last_change_id", "changes")
    ) == [(None, None, 9, 3)]


@parametrize_failure_point
def test_revenue_reflects_reassigned_and_ended_subscriptions(
    spark, lake, deliver, stopped_at, after
):
    initial_rows = [*[subscription("S-1", "A", 10, "2026-01-01")] * 2]
    initial_rows += [subscription("S-2", "B", 5, "2026-07-31")]
    revenue = MonthlyRevenue(lake, JULY)
    job = partial(
        revenue.keep_current, dumps(spark, subscriptions=initial_rows).subscriptions
    )
    ingest = partial(deliver, job, SUBSCRIPTIONS.change_schema)

    ingest(change(3, subscription("S-1", "A", 12, "2026-01-01")))
    assert collect_sorted_rows(revenue.totals.read()) == [("A", 1, 12), ("B", 1, 5)]
    with stopped_at(1, after):
        ingest(change(8, subscription("S-1", "B", 20, "2026-01-01")))
    ingest(
        change(4, subscription("S-1", "A", 99, "2026-01-01")),
        change(5, subscription("S-2", "B", 5, "2026-01-01", "2026-06-30")),
        change(6, subscription("S-3", "C", None, "2026-01-01", "2026-07-01")),
    )
    assert collect_sorted_rows(revenue.totals.read()) == [("B", 1, 20), ("C", 1, 0)]


def test_subscriptions_are_sharded_across_few_state_keys(
    spark, lake, deliver, monkeypatch, tmp_path
):
    monkeypatch.setattr("revload.streaming.revenue.LEAST_SHARDS", 1, raising=False)
    initial_rows = [subscription(f"S-{n}", "A", 10, "2026-01-01") for n in range(1024)]
    revenue = MonthlyRevenue(lake, JULY)
    job = partial(
        revenue.keep_current, dumps(spark, subscriptions=initial_rows).subscriptions
    )
    changes = [
        change(n, subscription(f"S-{n}", "B", 7, "2026-01-01")) for n in range(100)
    ]
    inbox = str(tmp_path / "inbox")
    schema = SUBSCRIPTIONS.change_schema

    deliver(job, schema, *changes[:60])
    monkeypatch.setattr("revload.streaming.revenue.LEAST_SHARDS", 9)
    make_df(spark, schema, changes[40:]).write.parquet(inbox, mode="append")
    restarted_query = (
        job(read_inbox(spark, inbox, schema)).trigger(availableNow=True).start()
    )
    restarted_query.awaitTermination()

    assert collect_sorted_rows(revenue.totals.read()) == [
        ("A", 924, 9240),
        ("B", 100, 700),
    ]
    assert restarted_query.lastProgress.stateOperators[0].numRowsTotal == 4


def test_subscriptions_in_same_shard_are_versioned_independently(
    spark, lake, deliver, monkeypatch
):
    monkeypatch.setattr("revload.streaming.revenue.LEAST_SHARDS", 1, raising=False)
    large_change_id = 2**62
    initial_rows = [
        (*subscription("S-1", "A", 10, "2026-01-01"), None),
        (*subscription("S-1", "B", 20, "2026-01-01"), None),
        (*subscription("S-2", "B", 5, "2026-01-01"), large_change_id),
        (*subscription("S-3", "C", 5, "2026-01-01", "2026-02-01"), 8),
    ]
    merged_df = make_df(
        spark, f"{SUBSCRIPTIONS.schema.toDDL()}, last_change_id long", initial_rows
    )
    revenue = MonthlyRevenue(lake, JULY)
    ingest = partial(
        deliver, partial(revenue.keep_current, merged_df), SUBSCRIPTIONS.change_schema
    )

    ingest(
        change(3, subscription("S-1", "B", 1, "2026-01-01")),
        change(2, subscription("S-1", "A", 99, "2026-01-01")),
        change(7, subscription("S-2", "A", 99, "2026-01-01")),
        change(9, subscription(None, "D", 4, "2026-01-01")),
    )
    assert collect_sorted_rows(revenue.totals.read()) == [("B", 2, 6), ("D", 1, 4)]
    ingest(
        change(6, subscription("S-3", "C", 99, "2026-01-01")),
        change(large_change_id + 1, subscription("S-2", "A", 2, "2026-01-01")),
        change(10, subscription(None, None, 4, "2026-01-01")),
    )
    assert collect_sorted_rows(revenue.totals.read()) == [("A", 1, 2), ("B", 1, 1)]


def test_unsharded_revenue_state_is_rejected(spark, lake, deliver):
    sources = dumps(spark, subscriptions=[subscription("S-1", "A", 10, "2026-01-01")])
    job = partial(MonthlyRevenue(lake, JULY).keep_current, sources.subscriptions)
    deliver(
        job,
        SUBSCRIPTIONS.change_schema,
        change(1, subscription("S-1", "A", 12, "2026-01-01")),
    )
    initial_state_table = lake.silver("mrr_2026_07_opening")
    initial_state_table.overwrite(initial_state_table.read_folder())
    with pytest.raises(UnsuitableTableError, match="has no shards"):
        deliver(job, SUBSCRIPTIONS.change_schema)


def test_replay_stores_state_on_disk_and_preserves_session_config(spark, lake):
    original_conf = spark.conf.getAll
    input_df = make_df(spark, TICKETS.schema, [high("2026-05-01")] * 40).repartition(1)

    replay(input_df, partial(jobs.keep_support_metrics, lake))

    table = jobs.support_metrics_table(lake)
    assert collect_sorted_rows(table.read().select("tickets")) == [(40,)]
    assert table.log.state().notes == {"batch_id": 2}
    assert table.log.work.matches("_checkpoint/state/0/*/*.changelog")
    assert spark.conf.getAll == original_conf


def test_log_compaction_preserves_table_contents(spark, lake):
    table = LiveTable(
        lake.gold("t"), ["key"], "version", summed=("seen",), compact_after=2
    )
    batches = [
        [("a", 5, 1, True), ("b", 1, 1, True)],
        [("a", 2, 1, True)],
        [("b", 2, 1, False)],
        [("a", 3, 2, True)],
    ]
    schema = "key string, version int, seen long, stands boolean"
    for batch_id, rows in enumerate(batches):
        table.apply(make_df(spark, schema, rows), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 5, 4)]
    assert table.log.state().rows == 2


def test_stream_fails_when_populated_sink_has_no_checkpoint(spark, lake, deliver):
    lake.silver(TICKETS.name).append(spark.range(1), batch_id=0)
    with pytest.raises(LostCheckpointError):
        deliver(
            partial(jobs.keep_silver_tickets, lake), TICKETS.schema, high("2026-05-01")
        )
