"""Test reports on small synthetic datasets against hand-computed results, including boundary cases."""

from datetime import timedelta
from decimal import Decimal

from pytest import approx

from revload.functions.dates import first_of_month
from revload.models import projections
from revload.plans import engagement, gold, refresh, silver, star
from revload.quality import keys, reconciliation, repair
from revload.quality import tickets as ticket_audits
from revload.reports import accounts, industries, retention, subscriptions, support
from revload.schemas import USAGE_SCHEMA
from tests.books import (
    JULY,
    JUNE,
    change,
    change_feeds,
    company,
    parse_date,
    dumps,
    make_df,
    parse_timestamp,
    number,
    subscription,
    ticket,
)
from tests.results import collect_sorted_rows

JAN, FEB, MAR, APR, MAY, JUN = (
    first_of_month(JUNE, -months_ago) for months_ago in range(5, -1, -1)
)


def make_company_history(company_id, mrr, load=None, industry="Retail", spikes=()):
    """Build a company's monthly fact rows, one per ``mrr`` value, ending in June."""
    months = [first_of_month(JUNE, n + 1 - len(mrr)) for n in range(len(mrr))]
    return [
        (
            company_id,
            "Acme",
            industry,
            month,
            number(revenue),
            0,
            number(support_load),
            0.0,
            month in spikes,
        )
        for month, revenue, support_load in zip(
            months, mrr, load or [0] * len(mrr), strict=True
        )
    ]


def fact(spark, *histories):
    return make_df(
        spark, gold.FACT_COLUMNS, [row for rows in histories for row in rows]
    )


def layers(spark, **source_rows):
    tables = silver.derive_layer(dumps(spark, **source_rows), JUNE)
    return tables, gold.build_fact(tables, JUNE)


def test_divergence_is_flagged_when_load_growth_reaches_twice_revenue_growth(spark):
    fact_df = fact(
        spark,
        make_company_history("A", [0, 100, 110, 121, 121], [5, 10, 12, 14.39, 99]),
    )
    result_df = industries.monthly_divergence(fact_df)
    assert collect_sorted_rows(result_df.drop("industry", "mrr", "support_load")) == [
        (FEB, None, None, False),
        (MAR, None, 1.0, False),
        (APR, approx(0.1), approx(0.2), True),
        (MAY, approx(0.1), approx(2.39 / 12), False),
        (JUN, 0.0, approx(84.61 / 14.39), False),
    ]


def test_industry_is_toxic_only_above_thirty_percent_load_ratio(spark):
    def make_yoy_history(industry, mrr, load):
        return make_company_history(
            industry, *([prev, *[0] * 11, curr] for prev, curr in (mrr, load)), industry
        )

    fact_df = fact(
        spark,
        make_yoy_history("at", (100, 100), (30, 30)),
        make_yoy_history("beyond", (0, 100), (0, 30.01)),
        make_yoy_history("climbing", (100, 150), (10, 20)),
        make_yoy_history("dry", (100, 0), (0, 7)),
    )
    assert collect_sorted_rows(industries.scorecard(fact_df, JUNE)) == [
        ("at", 100, 30, 0.3, 0.0, 0.0, "sustainable"),
        ("beyond", 100, number(30.01), approx(0.3001), None, None, "toxic"),
        ("climbing", 150, 20, approx(2 / 15), 0.5, 1.0, "diverging"),
        ("dry", 0, 7, None, -1.0, None, "no_revenue"),
    ]


def test_month_at_threshold_or_without_revenue_breaks_toxic_streak(spark):
    fact_df = fact(
        spark, make_company_history("A", [10, 10, 10, 10, 0, 10], [4, 5, 3, 6, 9, 7])
    )
    assert collect_sorted_rows(accounts.toxic_runs(fact_df, JUNE)) == [
        ("A", JAN, FEB, 2, 20, 9, False),
        ("A", APR, APR, 1, 10, 6, False),
        ("A", JUN, JUN, 1, 10, 7, True),
    ]


def test_rolling_three_month_toxicity_flags_each_transition_to_toxic(spark):
    fact_df = fact(
        spark, make_company_history("A", [0, 10, 10, 10, 10, 10], [1, 3, 3, 3, 0, 7])
    )
    assert collect_sorted_rows(
        accounts.rolling_toxicity(fact_df, JUNE).drop("company_id", "load_ratio")
    ) == [
        (FEB, 10, 4, True, True),
        (MAR, 20, 7, True, False),
        (APR, 30, 9, False, False),
        (MAY, 30, 6, False, False),
        (JUN, 30, 10, True, True),
    ]


def test_churn_is_measured_exactly_three_months_later(spark):
    fact_df = fact(
        spark,
        make_company_history(
            "A", [10, 10, 10, 0, 10, 0], [3, 4, 0, 0, 0, 0], spikes=[JAN]
        ),
        make_company_history("B", [10, 0, 10, 10, 10, 10]),
    )
    assert collect_sorted_rows(
        retention.churn_by_warning_sign(fact_df, JUNE).drop("industry")
    ) == [
        (False, False, 3, 1, approx(1 / 3)),
        (False, True, 1, 0, 0.0),
        (True, False, 1, 1, 1.0),
    ]


def test_revenue_bridge_classifies_new_expansion_contraction_churn_and_reactivation(
    spark,
):
    fact_df = fact(spark, make_company_history("A", [10, 15, 12, -3, 8, 8]))
    assert collect_sorted_rows(
        retention.revenue_bridge(fact_df, JUNE).drop("industry")
    ) == [
        (JAN, 0, 10, 0, 0, 0, 0, 10),
        (FEB, 10, 0, 0, 5, 0, 0, 15),
        (MAR, 15, 0, 0, 0, 3, 0, 12),
        (APR, 12, 0, 0, 0, 0, 12, 0),
        (MAY, 0, 0, 8, 0, 0, 0, 8),
        (JUN, 8, 0, 0, 0, 0, 0, 8),
    ]


def test_retention_looks_back_exactly_twelve_months(spark):
    june_mrr = {"grown": (10, 25), "lost": (30, 0), "new": (0, 99)}
    fact_df = fact(
        spark,
        *(
            make_company_history(name, [a, *[1] * 11, b])
            for name, (a, b) in june_mrr.items()
        ),
    )
    assert collect_sorted_rows(retention.yearly_retention(fact_df, JUNE)) == [
        ("Retail", JUN, 2, 1, 40, 25 / 40, 10 / 40)
    ]


def test_cohort_size_includes_lapsed_accounts(spark):
    fact_df = fact(
        spark,
        make_company_history("A", [10, 0, 5], [1, 2, 0]),
        make_company_history("B", [10] * 3),
        make_company_history("C", [0, 0, 4]),
    )
    assert collect_sorted_rows(retention.cohorts(fact_df, JUNE)) == [
        (APR, 0, 2, 2, 20, 1, 1.0),
        (APR, 1, 2, 1, 10, 2, 0.5),
        (APR, 2, 2, 2, 15, 0, 0.75),
        (JUN, 0, 1, 1, 4, 0, 1.0),
    ]


def test_lifetime_value_stops_at_first_churn_and_censors_active_accounts(spark):
    fact_df = fact(
        spark,
        make_company_history("returns", [10, 0, 99], [3, 50, 50]),
        make_company_history("stays", [20, 20, 40], [6, 2, -4]),
        make_company_history("joins", [0, 0, 30]),
    )
    assert collect_sorted_rows(
        retention.lifetime_value(fact_df, JUNE).drop("industry")
    ) == [
        (1, 3, 2, 1, 1.0, 20.0, 3.0, 17.0),
        (2, 1, 1, 0, 0.5, 30.0, 4.0, 26.0),
        (3, 1, 0, 0, 0.5, 50.0, 2.0, 48.0),
    ]


def test_health_outlook_applies_observed_transitions_with_absorbing_states(spark):
    # Of four transitions from healthy, two stay healthy, one turns toxic and one lapses.
    fact_df = fact(
        spark,
        make_company_history("A", [10] * 3),
        make_company_history("B", [0, 10, 10], [9, 3, 4]),
    )
    fact_df = fact_df.union(fact(spark, make_company_history("C", [0, 10, 0])))
    assert collect_sorted_rows(
        projections.health_outlook(fact_df, JUNE, months=2).drop("industry")
    ) == [
        *[(1, "healthy", 0.5), (1, "lapsed", 1.25), (1, "toxic", 1.25)],
        *[(2, "healthy", 0.25), (2, "lapsed", 1.375), (2, "toxic", 1.375)],
    ]


def test_trend_forecast_crosses_threshold_and_is_clamped_at_zero(spark):
    fact_df = fact(spark, make_company_history("A", [999, 50, 40, 30], [999, 3, 4, 5]))
    forecast_df = projections.forecast_trends(fact_df, JUNE, history=3, months=4)
    assert collect_sorted_rows(forecast_df.drop("industry")) == [
        (parse_date("2026-07-01"), 20, 6, False),
        (parse_date("2026-08-01"), 10, 7, True),
        (parse_date("2026-09-01"), 0, 8, False),
        (parse_date("2026-10-01"), 0, 9, False),
    ]


def test_threshold_sweep_flags_only_accounts_above_each_threshold(spark):
    metrics = {"A": (100, 30), "B": (300, 30), "unpaid": (0, 50)}
    fact_df = fact(
        spark,
        *(
            make_company_history(name, [mrr], [load])
            for name, (mrr, load) in metrics.items()
        ),
    )
    thresholds = [Decimal(text) for text in ("0.09", "0.10", "0.30")]
    assert collect_sorted_rows(accounts.threshold_sweep(fact_df, JUNE, thresholds)) == [
        (thresholds[0], 2, 2, 1.0, 1.0),
        (thresholds[1], 2, 1, 0.25, 0.5),
        (thresholds[2], 2, 0, 0.0, 0.0),
    ]


def test_expiry_window_includes_as_of_date_and_ninetieth_day(spark):
    end_dates = {
        "A": "2026-06-29",
        "B": "2026-06-30",
        "C": "2026-09-28",
        "D": "2026-09-29",
        "E": None,
    }
    subscription_rows = [
        subscription("S", name, 100, "2026-06-01", end)
        for name, end in end_dates.items()
    ]
    subscription_rows.append(subscription("S", "E", 1, "2026-06-01", "2026-07-31"))
    fact_df = fact(
        spark,
        *(
            make_company_history(name, [100], [45 if name == "B" else 15])
            for name in end_dates
        ),
    )
    result_df = accounts.expiring(
        fact_df, dumps(spark, subscriptions=subscription_rows).subscriptions, JUNE
    )
    assert collect_sorted_rows(result_df) == [
        ("B", parse_date("2026-06-30"), 0, 100, 45, 0.5),
        ("C", parse_date("2026-09-28"), 90, 100, 15, 0.0),
    ]


def test_group_toxicity_combines_revenue_of_duplicate_accounts(spark):
    company_rows = [
        company("A", "Lark, Inc."),
        company("B", "lark inc"),
        company("C", "Finch"),
    ]
    fact_df = fact(
        spark,
        make_company_history("A", [10], [30]),
        make_company_history("B", [90]),
        make_company_history("C", [1], [9]),
    )
    groups_df = keys.find_duplicate_accounts(dumps(spark, company_rows).companies)
    assert collect_sorted_rows(accounts.group_toxicity(fact_df, groups_df, JUNE)) == [
        ("A", 2, 1, 100, 30, False)
    ]


def test_highest_load_account_can_determine_industry_toxicity(spark):
    fact_df = fact(
        spark,
        make_company_history("A", [20], [30]),
        make_company_history("B", [100], [30]),
        make_company_history("C", [10], [1], "Zoo"),
    )
    assert collect_sorted_rows(industries.highest_load_account(fact_df, JUNE)) == [
        ("Retail", "A", 0.5, 0.5, 0.3, True),
        ("Zoo", "C", 1.0, 0.1, None, False),
    ]


def test_prorated_revenue_includes_start_and_end_dates(spark):
    subscription_rows = [
        subscription("S-1", "A", 30, "2026-04-30", "2026-06-01"),
        subscription("S-2", "B", 60, "2026-06-16"),
    ]
    sources = dumps(spark, subscriptions=subscription_rows)
    result_df = subscriptions.prorated_revenue(sources.subscriptions, JUNE)
    assert collect_sorted_rows(result_df) == [
        ("Base", APR, 30, 1),
        ("Base", MAY, 30, 30),
        ("Base", JUN, 90, 31),
    ]


def test_load_growth_components_sum_to_total_change(spark):
    earlier = [ticket("T", "A", f"{year}-06-30 23:59:59", 4) for year in (2024, 2025)]
    recent = [ticket("T", name, "2025-07-01", 9) for name in "AAB"]
    tables, _ = layers(
        spark, companies=[company("A"), company("B")], tickets=earlier + recent
    )
    assert collect_sorted_rows(
        support.decompose_load_growth(tables.support_tickets, tables.companies, JUNE)
    ) == [("Retail", 5, 30, 5.0, 5.0, 15.0)]


def test_incidents_use_inclusive_gap_and_require_distinct_tickets(spark):
    ticket_rows = [
        *[ticket("T-1", "A", "2026-05-31 12:00:00", 2, "high")] * 2,
        ticket("T-2", "A", "2026-06-01 12:00:00", None),
        ticket("T-3", "A", "2026-06-02 12:00:00", -1),
        *[ticket(f"T-{n}", "A", "2026-06-03 12:00:00.000001") for n in (4, 4, 5)],
        *[ticket(f"T-{n}", None, "2026-06-01") for n in (6, 7, 8)],
    ]
    tickets_df = silver.clean_tickets(dumps(spark, tickets=ticket_rows).support_tickets)
    assert collect_sorted_rows(support.incidents(tickets_df)) == [
        (
            "A",
            parse_timestamp("2026-05-31 12:00:00"),
            parse_timestamp("2026-06-02 12:00:00"),
            3,
            4,
            2,
            7,
        )
    ]
    zero_gap_df = support.incidents(tickets_df, gap=timedelta(0), least_tickets=2)
    assert collect_sorted_rows(zero_gap_df.select("distinct_tickets", "tickets")) == [
        (2, 3)
    ]


def test_duplicate_impact_counts_only_exact_duplicates_included_in_fact(spark):
    source_rows = {
        "companies": [company("A")] * 2,
        "subscriptions": [
            *[subscription("S-1", "A", 10, "2026-05-01", "2026-05-31")] * 3,
            subscription("S-1", "A", 7, "2026-05-01"),
            *[subscription("S-2", "unknown", 99, "2026-05-01")] * 2,
        ],
        "tickets": [
            ticket("T", "A", ts, 4) for ts in ("2026-06-01", "2026-04-30 23:59:59")
        ]
        * 2,
    }
    result_df = reconciliation.duplicate_row_impact(
        dumps(spark, **source_rows), layers(spark, **source_rows)[1], JUNE
    )
    assert collect_sorted_rows(result_df) == [(MAY, 37, 20, 0, 0), (JUN, 7, 0, 10, 5)]


def test_repair_preserves_records_with_null_ids(spark):
    subscription_rows = [
        subscription(None, "A", 10, "2026-06-01"),
        subscription(None, "B", 20, "2026-06-01"),
        *[subscription("S", "A", 1, "2026-06-01")] * 2,
    ]
    repaired = repair.build_repaired_layer(
        dumps(spark, [company("A"), company("B")], subscription_rows), JUNE
    )
    revenue_df = gold.build_fact(repaired, JUNE).select("company_id", "mrr")
    assert collect_sorted_rows(revenue_df) == [("A", 11), ("B", 20)]


def test_ticket_is_listed_once_per_status_conflict(spark):
    ticket_rows = [
        ticket("fine", "A", "2026-06-30 23:59:59", 0.01, status="Solved"),
        ticket("late", "A", "2026-07-01", None),
        ticket("odd", "A", None, 0, status="OPEN"),
        ticket("waiting", "A", "2026-06-01", None, status="pending"),
    ]
    tickets_df = silver.clean_tickets(dumps(spark, tickets=ticket_rows).support_tickets)
    assert collect_sorted_rows(
        ticket_audits.status_conflicts(tickets_df, JUNE).select("ticket_id", "issue")
    ) == [
        *[("late", "filed_in_future"), ("late", "solved_without_hours")],
        *[
            ("odd", "hours_not_positive"),
            ("odd", "open_with_hours"),
            ("odd", "undated"),
        ],
        ("waiting", "unknown_status"),
    ]


def test_late_ticket_restates_its_month_and_next_month_spike_flag(spark):
    tables, _ = layers(
        spark,
        companies=[company(name) for name in "ABC"],
        subscriptions=[subscription("S-1", "B", 10, "2026-05-01")],
        tickets=[
            ticket("T-1", "A", "2026-06-05", 1, "High"),
            ticket("T-2", "C", "2026-04-30", 6),
        ],
    )
    feeds = change_feeds(
        spark,
        companies=[change(1, company("B", "Renamed"))],
        subscriptions=[change(1, subscription("S-1", "B", 10, "2026-04-01"))],
        tickets=[
            change(1, ticket("T-3", "A", "2026-05-31", 2, "High")),
            change(2, ticket("T-4", "B", "2026-07-01", 2, "High")),
        ],
    )
    assert collect_sorted_rows(
        refresh.feed_restatements(tables, feeds, JUNE, JULY)
    ) == [
        ("A", MAY, 0, 1, 3, False, True),
        ("A", JUN, 0, 0, 0, True, False),
        ("B", APR, 10, 0, 0, False, False),
        ("C", APR, 0, 0, 7, False, False),
    ]


def test_rollup_counts_distinct_companies_per_subtotal(spark, lake):
    subscription_rows = [
        subscription("S-1", "A", 10, "2025-12-31", "2026-01-01"),
        subscription("S-2", "B", 5, "2026-01-01", "2026-01-31"),
    ]
    silver_and_fact = layers(
        spark, companies=[company("A"), company("B")], subscriptions=subscription_rows
    )
    star.publish_star(lake, *silver_and_fact)
    result_df = star.industry_rollup(star.read_star(lake))
    assert collect_sorted_rows(
        result_df.select("industry", "year", "quarter", "paying_companies", "mrr")
    ) == [
        ("Retail", 2025, 4, 1, 10),
        ("Retail", 2025, None, 1, 10),
        ("Retail", 2026, 1, 2, 15),
        ("Retail", 2026, None, 2, 15),
        ("Retail", None, None, 2, 25),
        (None, None, None, 2, 25),
    ]


def test_each_usage_record_is_counted_or_quarantined_exactly_once(spark, lake):
    silver_and_fact = layers(
        spark,
        companies=[company("A"), company("trial")],
        subscriptions=[subscription("S", "A", 10, "2026-05-01", "2026-07-31")],
        tickets=[ticket("T", "A", "2026-06-01", 7)],
    )
    usage_rows = [
        *[(1, "A", 7, parse_date("2026-06-30"), 4, 4, None), (2, "A", 7, JUN, 0, 0, 1)]
        * 2,
        (3, "A", 7, JUN, 4, 0, 9),
        (4, "trial", None, MAY, 2, 0, -1),
        (5, "A", 7, JUN, 4, 5, 1),
        (6, "a", 7, JUN, 4, 1, 1),
        (7, "A", 7, parse_date("2026-07-01"), 4, 1, 1),
    ]
    engagement.write_engagement(
        lake, *silver_and_fact, make_df(spark, USAGE_SCHEMA, usage_rows), JUNE
    )
    assert collect_sorted_rows(lake.gold(engagement.ENGAGEMENT_TABLE).read()) == [
        ("A", MAY, 10, 0, 0, 0, 0, 0, None, None),
        ("A", JUN, 10, 8, 1, 8, 4, 9, 0.5, 2.0),
        ("trial", MAY, 0, 0, 0, 2, 0, -1, 0.0, None),
    ]
    assert collect_sorted_rows(
        lake.silver(engagement.QUARANTINE_TABLE).read().select("usage_id", "reason")
    ) == [
        (2, "bad_seats"),
        (5, "bad_active_seats"),
        (6, "unknown_company"),
        (7, "month_not_reported"),
    ]
