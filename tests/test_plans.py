"""Tests that physical plans stay efficient at cluster scale, where no table can be broadcast."""

import re

import pytest

from revload.models import churn, projections
from revload.plans import gold, silver, star
from revload.plans.dumps import load_fact
from revload.reports import accounts, retention, subscriptions
from revload.sources.extracts import read_all_dumps
from tests.books import JUNE
from tests.results import NAMED_QUERIES, get_physical_plan


@pytest.fixture(autouse=True)
def large_cluster(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.maxMetadataStringLength", 1_000)


def count_company_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning(company_id")


def test_fact_aggregates_tickets_map_side_and_avoids_shuffle_after_explode(
    spark, books
):
    plan = get_physical_plan(load_fact(spark, books["small"]))
    post_explode_plan, pre_explode_plan = plan.split("Generate explode(sequence(")
    assert "Exchange" not in post_explode_plan
    assert "Join" not in plan
    assert "partial_sum(resolution_time_hours" in pre_explode_plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at", pre_explode_plan
    )


@pytest.mark.parametrize(
    "name", ["toxic_score", "most_expensive_industries", "growth_divergence"]
)
def test_telemetry_column_is_pruned_when_priority_is_unused(spark, books, name):
    assert "telemetry_metadata" not in get_physical_plan(
        NAMED_QUERIES[name](spark, books["small"])
    )


def test_clean_tickets_parses_json_once_without_shuffle(spark, books):
    plan = get_physical_plan(
        silver.clean_tickets(read_all_dumps(spark, books["small"]).support_tickets)
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_reports_do_not_shuffle_bucketed_fact(spark, lake, books):
    tables = silver.derive_layer(read_all_dumps(spark, books["small"]), JUNE)
    fact_state = gold.store_fact(lake, JUNE, silver=tables, buckets=4)
    fact_df = gold.fact_table(lake).read()
    star.publish_star(lake, tables, fact_df, fact_state.buckets)

    for report in (
        accounts.toxic_runs,
        accounts.rolling_toxicity,
        accounts.unpaid_load,
        retention.churn_by_warning_sign,
        retention.revenue_bridge,
        retention.yearly_retention,
        retention.cohorts,
        projections.health_outlook,
        churn.examples,
    ):
        assert count_company_shuffles(report(fact_df, JUNE)) == 0
        assert (
            count_company_shuffles(report(gold.fact_table(lake).read_folder(), JUNE))
            == 1
        )
    assert count_company_shuffles(star.industry_rollup(star.read_star(lake))) == 0
    cost_to_serve_plan = get_physical_plan(
        subscriptions.cost_to_serve(fact_df, tables.subscriptions, JUNE)
    )
    assert not re.search(
        r"hashpartitioning\(company_id#\d+, metric_month", cost_to_serve_plan
    )
    assert "Bucketed: true" in cost_to_serve_plan
    assert "Not(EqualTo(mrr,0.00))" in get_physical_plan(accounts.toxic_scores(fact_df))
