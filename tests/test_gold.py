"""Tests for the silver and gold layers on a small dataset with hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from revload.plans import gold, silver, star
from revload.plans.silver import CalendarLimits
from revload.quality import reconciliation
from revload.reports import industries
from tests.books import (
    JUNE,
    company,
    parse_date,
    dumps,
    parse_timestamp,
    number,
    subscription,
    ticket,
)
from tests.results import sort_rows, collect_sorted_rows

COMPANIES = [
    company("mover", "Mover", "Health"),
    company("leaver", "Leaver", "Schools"),
    company("prospect", "Prospect", None),
]
SUBSCRIPTIONS = [
    subscription(
        "old plan", "mover", 100, "2026-03-10", "2026-04-14", status="cancelled"
    ),
    subscription("new plan", "mover", 300, "2026-04-15"),
    subscription("short", "leaver", 50, "2026-03-31", "2026-05-01", status="cancelled"),
    subscription("booked ahead", "leaver", 999, "2026-08-01"),
    subscription("reversed", "leaver", 999, "2026-05-01", "2026-04-30"),
    subscription("orphan", "Mover", 999, "2026-04-01"),
]
TICKETS = [
    ticket("T-1", "mover", "2026-03-31 23:59:59", 2, "High"),
    *[ticket("T-2", "mover", "2026-04-01", 1, "high")] * 3,
    *[ticket(f"T-3{n}", "mover", "2026-05-09", 0.5, "HIGH") for n in range(10)],
    ticket("T-4", "mover", "2026-06-02", None, None, "open"),
    ticket("T-5", "leaver", "2026-04-20", 29, "Low"),
    ticket("T-6", "prospect", "2026-05-05", 4, " High"),
    ticket("T-7", "prospect", "2026-02-05", 7, "High"),
]


@pytest.fixture
def book(spark):
    return dumps(spark, COMPANIES, SUBSCRIPTIONS, TICKETS)


@pytest.fixture
def tables(book):
    return silver.derive_layer(book, JUNE)


def collect_fact_metrics(fact_df):
    """Collect (company, month, MRR, high-priority tickets, load, percent change, spike flag)."""
    pct_change = F.round("high_priority_mom_pct_spike", 1)
    return collect_sorted_rows(
        fact_df.drop("company_name", "industry").withColumns(
            {
                "metric_month": F.month("metric_month"),
                "high_priority_mom_pct_spike": pct_change,
            }
        )
    )


def test_build_fact_with_default_rules(tables):
    assert collect_fact_metrics(gold.build_fact(tables, JUNE)) == [
        ("leaver", 3, 50, 0, 0, 0, False),
        ("leaver", 4, 50, 0, 30, 0, False),
        ("leaver", 5, 50, 0, 0, 0, False),
        ("leaver", 6, 0, 0, 0, 0, False),
        ("mover", 3, 100, 1, 3, None, True),
        ("mover", 4, 400, 3, 6, 200, False),
        ("mover", 5, 300, 10, 15, 233.3, True),
        ("mover", 6, 300, 0, 1, -100, False),
        ("prospect", 3, 0, 0, 0, 0, False),
        ("prospect", 4, 0, 0, 0, 0, False),
        ("prospect", 5, 0, 0, 5, 0, False),
        ("prospect", 6, 0, 0, 0, 0, False),
    ]


def test_legacy_rules_count_missing_priority_and_drop_declining_months(spark):
    no_priority_ticket = ticket("T-8", "mover", "2026-04-02", 1, None)
    raw_tables = dumps(
        spark, COMPANIES[:1], SUBSCRIPTIONS, [*TICKETS, no_priority_ticket]
    )
    assert collect_fact_metrics(
        gold.build_fact(silver.derive_layer(raw_tables, JUNE), JUNE, gold.LEGACY_RULES)
    ) == [
        ("mover", 3, 100, 1, 3, 0, False),
        ("mover", 4, 400, 4, 8, 300, True),
        ("mover", 5, 300, 10, 15, 150, False),
    ]


def test_spike_threshold_is_configurable(tables):
    fact_df = gold.build_fact(
        tables, JUNE, gold.SpikeRules(percent=150, flag_rise_from_zero=False)
    )
    assert [
        month for _, month, *_, flagged in collect_fact_metrics(fact_df) if flagged
    ] == [4, 5]


def test_most_expensive_ranks_by_months_with_load_or_all_months(tables):
    fact_df = gold.build_fact(tables, JUNE)
    assert collect_sorted_rows(industries.most_expensive(fact_df)) == [
        (1, "Schools", 0.6),
        (2, "Health", 25 / 1100),
    ]
    assert collect_sorted_rows(
        industries.most_expensive(fact_df, by="company_name", loaded_only=False)
    ) == [
        (1, "Leaver", 0.2),
        (2, "Mover", 25 / 1100),
        (3, "Prospect", None),
    ]


def test_toxic_years_with_custom_cost_and_grain(tables):
    fact_df = gold.build_fact(tables, JUNE)
    result_df = industries.toxic_years(
        fact_df, number("0.5"), number(22), by="company_id"
    )
    assert collect_sorted_rows(result_df) == [
        ("leaver", 2026, 1, 50, 660, 13.2, True),
        ("mover", 2026, 1, 1100, 550, 0.5, False),
    ]


def test_company_deduplication_keeps_latest_row_regardless_of_input_order(spark):
    rows = [
        company("C", "A", "A", None),
        company("C", "A", "A", "2024-01-01"),
        company("C", None, "A"),
        company("C", "a", "A"),
        company("C", "Z", None),
        company("C", "Z", "Z"),
        company(None),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        deduplicated_df = silver.clean_companies(dumps(spark, input_rows).companies)
        assert collect_sorted_rows(deduplicated_df) == [
            ("C", "Z", parse_timestamp("2025-01-01"), "Z")
        ]


@pytest.mark.parametrize(
    ("dates", "limits", "months"),
    [
        ([("2026-05-31", None)], CalendarLimits(), [5, 6]),
        (
            [("2026-05-31", "2026-05-31"), (None, "2026-08-01")],
            CalendarLimits(),
            [5, 6, 7, 8],
        ),
        ([("2026-07-01", None)], CalendarLimits(), []),
        ([(None, None)], CalendarLimits(), []),
        ([("2026-05-01", "9999-12-31")], CalendarLimits(months_ahead=1), [5, 6, 7]),
        (
            [("1900-01-01", None)],
            CalendarLimits(parse_date("2026-04-09"), 3),
            [4, 5, 6],
        ),
    ],
)
def test_calendar_spans_subscription_dates_within_limits(spark, dates, limits, months):
    raw_tables = dumps(
        spark, subscriptions=[subscription("S", None, 0, *pair) for pair in dates]
    )
    calendar_df = silver.build_calendar(raw_tables.subscriptions, JUNE, limits)
    assert collect_sorted_rows(calendar_df) == [
        (parse_date(f"2026-{month:02}-01"), 2026) for month in months
    ]


@pytest.mark.parametrize(
    ("first", "mrr", "load"), [("2026-02-01", 1250, 68), ("2026-05-01", 650, 21)]
)
def test_fact_reconciles_within_calendar_limits(lake, book, first, mrr, load):
    silver.write_layer(lake, book, JUNE, CalendarLimits(parse_date(first)))
    gold.store_fact(lake, JUNE)
    report_df = reconciliation.reconcile(
        silver.read_layer(lake), gold.fact_table(lake).read(), JUNE
    )
    counted_df = report_df.filter("fate = 'counted'").select(
        "source_total", "fact_total"
    )
    assert collect_sorted_rows(counted_df) == sort_rows([(mrr, mrr), (load, load)])


def test_joining_star_schema_reproduces_fact(lake, tables):
    fact_df = gold.build_fact(tables, JUNE)
    row_counts = star.publish_star(lake, tables, fact_df)
    dim_company_df, dim_month_df, star_fact_df = star.read_star(lake)

    assert row_counts == {"dim_company": 3, "dim_month": 4, "fact_company_month": 12}
    assert not {"company_name", "industry"} & set(star_fact_df.columns)
    joined_df = star_fact_df.join(dim_company_df, "company_id").join(
        dim_month_df, "metric_month"
    )
    assert collect_sorted_rows(
        joined_df.select(*fact_df.columns)
    ) == collect_sorted_rows(fact_df)
