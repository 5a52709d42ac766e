"""Tests for data quality checks and repairs on synthetic defects the layer jobs never produce."""

import random

from pyspark.sql import functions as F

from revload.plans import gold, history, silver
from revload.quality import checks, feeds, reconciliation, repair, validation
from tests.books import (
    JUNE,
    change,
    change_feeds,
    company,
    parse_date,
    dumps,
    make_df,
    parse_timestamp,
    subscription,
    ticket,
)
from tests.results import collect_sorted_rows


def build_minimal_silver(spark):
    return silver.derive_layer(
        dumps(spark, [company("A")], [subscription("S", "A", 10, "2026-04-01")]), JUNE
    )


def test_bitmap_date_uniqueness_check_matches_distinct_count(spark):
    rng = random.Random(5)
    dates = [
        parse_date(f"{year}-{month:02}-01")
        for year in range(2015, 2027)
        for month in range(1, 13)
    ]
    dates += [
        None,
        parse_date("2026-01-02"),
        parse_date("0001-01-01"),
        parse_date("9999-12-31"),
    ]
    rows = [(rng.choice(["A", "A", "B", None]), rng.choice(dates)) for _ in range(900)]
    expected_violations = len(rows) - len({row for row in rows if None not in row})

    bitmap_check, groups = checks.unique_dates("key", "day")
    df = make_df(spark, "key string, day date", rows)
    report_df = checks.run_checks(df, "t", groups, bits=bitmap_check)
    assert collect_sorted_rows(report_df) == [
        ("t", "bits", 900, expected_violations, False)
    ]


def test_corrupted_fact_fails_all_gold_checks(spark):
    fact_df = gold.build_fact(build_minimal_silver(spark), JUNE, gold.LEGACY_RULES)
    measures = [
        "mrr",
        "priority_tickets",
        "support_load_score",
        "high_priority_mom_pct_spike",
    ]
    corrupted_df = fact_df.filter("metric_month = '2026-05-01'").withColumns(
        dict.fromkeys(measures, F.lit(-1))
        | {"high_priority_mom_spike_flag": F.lit(None)}
    )
    report_df = validation.check_gold(fact_df.union(corrupted_df), gold.LEGACY_RULES)
    assert (
        collect_sorted_rows(report_df.select("rows_checked", "violations", "passed"))
        == [(4, 1, False)] * 6
    )


def test_reconciliation_detects_revenue_missing_from_fact(spark):
    tables = build_minimal_silver(spark)
    incomplete_df = gold.build_fact(tables, JUNE).filter("metric_month <> '2026-05-01'")
    report_df = reconciliation.reconcile(tables, incomplete_df, JUNE).filter(
        "source_total <> fact_total"
    )
    assert collect_sorted_rows(report_df) == [
        ("raw_subscriptions", "counted", 1, 30, 20)
    ]


def test_repair_normalizes_deduplicates_and_recovers_truncated_json(spark):
    truncated_json_ticket = (
        *ticket("T-2", "a", "2026-06-02", 2)[:-1],
        '{"priority": "HIGH", "os": "Sl',
    )
    raw_tables = dumps(
        spark,
        [
            company("A", industry="law "),
            company("B", industry="Law"),
            company("C", industry="Law"),
        ],
        [
            subscription("S-1", "A", 10, "2026-05-01"),
            subscription("S-1", "A", 10, "2026-05-01", "2026-05-31"),
            *[subscription("S-2", " A", 7, "2026-06-01")] * 2,
        ],
        [
            ticket("T-1", "A", "2026-06-01", None, status="open"),
            ticket("T-1", "A", "2026-06-01", 4),
            truncated_json_ticket,
        ],
    )
    fact_df = gold.build_fact(
        repair.build_repaired_layer(raw_tables, JUNE), JUNE
    ).filter("company_id = 'A'")
    assert collect_sorted_rows(
        fact_df.select("industry", "mrr", "priority_tickets", "support_load_score")
    ) == [
        ("Law", 7, 1, 8),
        ("Law", 10, 0, 0),
    ]


def test_out_of_order_change_is_reported_and_excluded_from_history(spark):
    def make_name_change(change_id, name, changed_at):
        return *change(change_id, company("A", name))[:-1], parse_timestamp(changed_at)

    raw_tables = dumps(spark, [company("A", "First")])
    changes = change_feeds(
        spark,
        [
            make_name_change(1, "Passing", "2026-07-03 08:00"),
            *[make_name_change(3, "Second", "2026-07-03 09:00")] * 2,
            make_name_change(4, "Second", "2026-07-05"),
            make_name_change(2, "Stale", "2026-07-09"),
        ],
    )
    summary_df = feeds.summarize_feeds(raw_tables, changes, JUNE).filter(
        "row_count > 0"
    )
    assert collect_sorted_rows(summary_df) == [("company_updates", 5, 1, 1, 0, 0, 1)]
    assert collect_sorted_rows(
        history.build_company_history(raw_tables.companies, changes.companies)
    ) == [
        ("A", "First", "Retail", None, parse_date("2026-07-02")),
        ("A", "Second", "Retail", parse_date("2026-07-03"), None),
    ]
