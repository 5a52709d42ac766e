"""Merges, refreshes and rebuilds produce the same tables regardless of batching or interruptions."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revload.operators import joins
from revload.plans import gold, rebuild, refresh, silver, upsert
from revload.plans.silver import UNLIMITED, CalendarLimits
from revload.schemas import SUBSCRIPTIONS, TICKETS
from revload.sources.scratch import materialize
from tests.books import (
    JULY,
    JUNE,
    change,
    change_feeds,
    company,
    parse_date,
    dumps,
    subscription,
    ticket,
)
from tests.results import collect_sorted_rows

SOURCE_TABLES = {
    "companies": [company(name) for name in ("A", "B", "C", "quiet")],
    "subscriptions": [
        subscription("S-1", "A", 10, "2026-03-01"),
        subscription("S-1", "A", 11, "2026-03-01"),
        subscription("S-2", "B", 20, "2026-04-01", "2026-09-30"),
        *[subscription("S-3", "quiet", 30, "2026-04-01")] * 2,
    ],
    "tickets": [
        ticket("T-1", "A", "2026-04-03", priority="High"),
        ticket("T-2", "A", "2026-05-03", priority="High"),
        ticket("T-3", "quiet", "2026-06-03", priority="High"),
        ticket("T-4", "quiet", "2026-01-03"),
        ticket("T-5", "new", "2026-05-03"),
    ],
}

CHANGE_FEEDS = {
    "nothing": {},
    "late and moved": {
        "companies": [
            change(1, company("C", "Renamed", None)),
            change(2, company("new")),
        ],
        "subscriptions": [
            change(1, subscription("S-2", "C", 20, "2026-04-01", "2026-05-01"))
        ],
        "tickets": [
            change(1, ticket("T-1", "B", "2026-07-03", priority="High")),
            change(2, ticket("T-6", "quiet", "2026-07-04", priority="High")),
        ],
    },
    "earlier calendar": {
        "subscriptions": [change(1, subscription("S-4", "B", 5, "2025-12-01"))]
    },
    "shorter calendar": {
        "subscriptions": [
            change(n, subscription(f"S-{n}", "A", 1, "2026-03-01", "2026-04-01"))
            for n in (1, 2, 3)
        ]
    },
}


def start(spark, lake, limits=UNLIMITED, **fact_options):
    silver.write_layer(lake, dumps(spark, **SOURCE_TABLES), JUNE, limits)
    gold.store_fact(lake, JUNE, **fact_options)


def read_fact_rows(lake):
    return collect_sorted_rows(gold.fact_table(lake).read())


def rebuild_fact_rows(spark, feeds, **options):
    tables = silver.derive_layer(dumps(spark, **SOURCE_TABLES), JUNE)
    merged, _ = refresh.plan_refresh(tables, feeds, JULY, **options)
    return collect_sorted_rows(
        gold.build_fact(merged.silver(merged.months), JULY, merged.rules)
    )


def test_merge_is_idempotent_and_independent_of_batch_order(spark, lake):
    latest = subscription("S-1", "B", None, "2026-03-01")
    inserted = subscription("S-9", "A", 9, "2026-07-01")
    batches = [
        [change(4, subscription("S-1", "A", 12, "2026-03-01", "2026-07-01"))],
        [change(7, latest), change(7, latest)],
        [change(5, inserted), change(7, latest)],
    ]
    unchanged_rows = [(*row, None) for row in SOURCE_TABLES["subscriptions"][2:]]
    table = lake.silver(SUBSCRIPTIONS.name)
    for order in itertools.permutations(batches):
        table.overwrite(dumps(spark, **SOURCE_TABLES).subscriptions)
        for batch in order:
            feed = change_feeds(spark, subscriptions=batch).subscriptions
            merged = upsert.merge_feed(lake, SUBSCRIPTIONS, feed)
        assert collect_sorted_rows(table.read()) == [
            (*latest, 7),
            *unchanged_rows,
            (*inserted, 5),
        ]
    assert upsert.merge_feed(lake, SUBSCRIPTIONS, feed) == merged


def test_merge_rewrites_only_old_and_new_partitions_of_moved_ticket(spark, lake):
    silver.write_table(lake, TICKETS.name, dumps(spark, **SOURCE_TABLES), JUNE)
    table = lake.silver(TICKETS.name)
    files_before = set(table.read().inputFiles())
    feeds = change_feeds(spark, tickets=[change(1, ticket("T-1", "B", "2026-06-09"))])

    assert upsert.merge_feed(lake, TICKETS, feeds.support_tickets).rows == 5

    rewritten_partitions = {
        file.split("/")[-2] for file in files_before ^ set(table.read().inputFiles())
    }
    assert rewritten_partitions == {"month=2026-04-01", "month=2026-06-01"}
    assert collect_sorted_rows(table.read().select("ticket_id", "last_change_id")) == [
        ("T-1", 1),
        *[(f"T-{n}", None) for n in range(2, 6)],
    ]


@pytest.mark.parametrize(("case", "closed"), list(zip(CHANGE_FEEDS, [4, 4, 3, 2])))
def test_refresh_matches_full_rebuild_and_predicted_restatements(
    spark, lake, caplog, case, closed
):
    caplog.set_level("INFO", "revload")
    feeds = change_feeds(spark, **CHANGE_FEEDS[case])
    start(spark, lake)
    reported_df = materialize(gold.fact_table(lake).read())
    predicted = collect_sorted_rows(refresh.stored_restatements(lake, feeds, JULY))
    silver_restatements_df = refresh.feed_restatements(
        silver.read_layer(lake), feeds, JUNE, JULY
    )
    assert collect_sorted_rows(silver_restatements_df) == predicted

    refreshed = refresh.refresh(lake, feeds, JULY)

    assert read_fact_rows(lake) == rebuild_fact_rows(spark, feeds)
    assert predicted == collect_sorted_rows(
        refresh.restatements(reported_df, gold.fact_table(lake).read(), JUNE)
    )
    assert f"keeps {closed} closed months" in caplog.text
    assert refresh.refresh(lake, feeds, JULY) == refreshed


@pytest.mark.parametrize(
    ("amount", "since", "months", "gain"),
    [(12, "2026-03-01", (3, 4, 5, 6), 2), (10, "2026-01-01", (1, 2), 10)],
    ids=["repriced", "backdated to before the calendar"],
)
def test_restatements_scale_partition_count_to_bound_task_size(
    spark, lake, monkeypatch, amount, since, months, gain
):
    monkeypatch.setattr(refresh, "COMPANY_MONTHS_PER_TASK", 100, raising=False)
    company_ids = [f"C-{n:03}" for n in range(800)]
    sources = dumps(
        spark,
        [company(company_id) for company_id in company_ids],
        [
            subscription(company_id, company_id, 10, "2026-03-01")
            for company_id in company_ids
        ],
    )
    changes = [
        change(n, subscription(key, key, amount, since))
        for n, key in enumerate(company_ids)
    ]
    feeds = change_feeds(spark, subscriptions=changes)
    silver.write_layer(lake, sources, JUNE)
    gold.store_fact(lake, JUNE)
    expected = [
        (company_id, parse_date(f"2026-0{month}-01"), gain, 0, 0, False, False)
        for company_id in company_ids
        for month in months
    ]

    for report_df in (
        refresh.feed_restatements(silver.read_layer(lake), feeds, JUNE, JULY),
        refresh.stored_restatements(lake, feeds, JULY),
    ):
        rows = collect_sorted_rows(report_df.withColumn("task", F.spark_partition_id()))
        assert [row[:-1] for row in rows] == expected
        assert max(Counter(row[-1] for row in rows).values()) <= 200


@pytest.mark.parametrize("case", CHANGE_FEEDS)
def test_refresh_of_month_partitioned_fact_matches_full_rebuild(spark, lake, case):
    feeds = change_feeds(spark, **CHANGE_FEEDS[case])
    start(spark, lake, by_month=True)
    refreshed = refresh.refresh(lake, feeds, JULY)
    expected = rebuild_fact_rows(spark, feeds)
    assert (read_fact_rows(lake), refreshed.rows) == (expected, len(expected))


def test_refresh_preserves_partitions_before_earliest_change(spark, lake):
    start(spark, lake, by_month=True)
    table = gold.fact_table(lake)
    files_before = set(table.read().inputFiles())
    late_feeds = change_feeds(
        spark, tickets=[change(1, ticket("T-7", "B", "2026-05-09"))]
    )

    refresh.refresh(lake, late_feeds, JULY)

    preserved_partitions = {
        file.split("/")[-2] for file in files_before & set(table.read().inputFiles())
    }
    assert preserved_partitions == {"month=2026-03-01", "month=2026-04-01"}
    assert read_fact_rows(lake) == rebuild_fact_rows(spark, late_feeds)


def test_refresh_above_broadcast_threshold_matches_full_rebuild(
    spark, lake, caplog, monkeypatch
):
    caplog.set_level("INFO", "revload")
    feeds = change_feeds(spark, **CHANGE_FEEDS["late and moved"])
    expected = rebuild_fact_rows(spark, feeds)
    start(spark, lake)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    refresh.refresh(lake, feeds, JULY)
    assert read_fact_rows(lake) == expected
    assert "keeps 4 closed months" in caplog.text


def test_successive_refreshes_handle_earlier_as_of_date(spark, lake):
    start(spark, lake)
    moved_again = {
        "tickets": [change(5, ticket("T-1", "C", "2026-03-03", priority="High"))]
    }
    for feeds, as_of in [
        (CHANGE_FEEDS["late and moved"], JULY),
        (moved_again, parse_date("2026-05-15")),
    ]:
        refresh.refresh(lake, change_feeds(spark, **feeds), as_of)
        assert read_fact_rows(lake) == collect_sorted_rows(
            gold.build_fact(silver.read_layer(lake), as_of)
        )


def test_refresh_preserves_fact_rules_limits_and_bucketing(spark, lake):
    feeds = change_feeds(spark, **CHANGE_FEEDS["late and moved"])
    options = {
        "rules": gold.LEGACY_RULES,
        "limits": CalendarLimits(parse_date("2026-04-01"), 0),
    }
    start(spark, lake, buckets=2, **options)
    assert refresh.refresh(lake, feeds, JULY).buckets == ("company_id", 2)
    assert read_fact_rows(lake) == rebuild_fact_rows(spark, feeds, **options)


def test_refresh_recovers_from_repeated_interruptions(spark, lake, stopped_at):
    feeds = change_feeds(spark, **CHANGE_FEEDS["late and moved"])
    start(spark, lake)
    for _ in ("companies", "subscriptions", "tickets", "calendar"):
        with stopped_at(2):
            refresh.refresh(lake, feeds, JULY)
    assert gold.get_as_of_date(gold.fact_table(lake).stored_state()) == JUNE
    refresh.refresh(lake, feeds, JULY)
    assert read_fact_rows(lake) == rebuild_fact_rows(spark, feeds)


def test_refresh_propagates_direct_silver_appends_to_gold(spark, lake):
    start(spark, lake)
    late_tickets_df = dumps(
        spark, tickets=[ticket("T-9", "C", "2026-03-09")]
    ).support_tickets
    lake.silver("support_tickets").append(silver.clean_tickets(late_tickets_df))
    refresh.refresh(lake, change_feeds(spark), JULY)
    assert read_fact_rows(lake) == collect_sorted_rows(
        gold.build_fact(silver.read_layer(lake), JULY)
    )


def test_resumed_rebuild_skips_completed_tables(spark, lake, stopped_at):
    sources = dumps(spark, **SOURCE_TABLES)
    with stopped_at(3):
        rebuild.resumable_rebuild(lake, sources, JUNE)
    completed_state = lake.silver("subscriptions").state()
    assert not spark.catalog.tableExists(lake.silver("support_tickets").name)

    states = rebuild.resumable_rebuild(lake, sources, JUNE)

    assert states["subscriptions"] == completed_state
    assert [(state.rows, state.notes["run"]) for state in states.values()] == [
        (4, 1),
        (5, 1),
        (5, 2),
        (7, 2),
        (28, 2),
    ]
    assert read_fact_rows(lake) == collect_sorted_rows(
        gold.build_fact(silver.derive_layer(sources, JUNE), JUNE)
    )
    assert rebuild.resumable_rebuild(lake, sources, JUNE) == states


def test_rebuild_with_different_as_of_date_overwrites_all_tables(spark, lake):
    rebuild.resumable_rebuild(lake, dumps(spark, **SOURCE_TABLES), JUNE)
    states = rebuild.resumable_rebuild(lake, dumps(spark), JULY)
    assert [state.rows for state in states.values()] == [0] * 5
