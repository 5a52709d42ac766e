"""Tests for model holdout accuracy, data leakage, and scoring with persisted models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revload.definitions import load_definition
from revload.models import churn, hours, priority, segments, tiers
from revload.models.store import retired_model_folders
from revload.plans import gold, silver
from revload.plans.dumps import load_fact, load_tickets
from revload.sources.scratch import materialize
from tests.books import (
    JUNE,
    company,
    parse_date,
    dumps,
    make_df,
    parse_timestamp,
    subscription,
    ticket,
)
from tests.results import NAMED_QUERIES, assert_same_rows, run_sql

HOLDOUT_PREDICATE = "(created_at IS NULL OR ticket_day >= DATE '2026-01-01')"

# Per model: SQL for the rows it must score, and a predicate every prediction must satisfy.
COVERAGE = {
    "churn_risk_model": (
        f"""SELECT company_id, metric_month,
                lead(mrr) OVER (PARTITION BY company_id ORDER BY metric_month) <= 0
            FROM ({load_definition("gold_company_monthly_metrics")})
            WHERE metric_month IN (DATE '2026-03-01', DATE '2026-06-01')
            QUALIFY mrr > 0""",
        lambda probability: 0 <= probability <= 1,
    ),
    "priority_imputation": (
        f"""SELECT ticket_id, created_at, priority_class
            FROM ({load_definition("parsed_tickets")})
            WHERE priority_class = 'Unknown' OR {HOLDOUT_PREDICATE}""",
        lambda predicted: predicted in ("High", "Medium", "Low"),
    ),
    "open_ticket_hours_estimate": (
        f"""SELECT ticket_id, company_id, created_at, resolution_time_hours AS hours
            FROM ({load_definition("parsed_tickets")})
            WHERE hours IS NULL OR (hours > 0 AND {HOLDOUT_PREDICATE})""",
        lambda estimate: 0 < estimate < np.inf,
    ),
    "company_segments": (
        load_definition("paying_year"),
        lambda segment: segment in range(5),
    ),
}


@pytest.fixture(scope="module")
def fact(spark, books):
    return materialize(load_fact(spark, books["large"]))


@pytest.fixture(scope="module")
def tickets(spark, books):
    return materialize(load_tickets(spark, books["medium"]))


def is_held_out():
    return F.col("created_at").isNull() | (
        F.col("created_at") >= parse_timestamp("2026-01-01")
    )


def read_model_report(lake, model):
    return lake.model(model.NAME).read().first()


@pytest.mark.parametrize("book", ["odd", "empty"])
@pytest.mark.parametrize("name", COVERAGE)
def test_every_row_gets_valid_prediction(spark, books, name, book):
    sql, is_valid = COVERAGE[name]
    result = NAMED_QUERIES[name](spark, books[book]).toArrow()
    *input_cols, prediction_col = result.column_names
    assert_same_rows(result.select(input_cols), run_sql(books[book], sql))
    assert all(map(is_valid, result[prediction_col].to_pylist()))


def test_churn_scores_meet_auc_threshold_and_match_holdout_churn_rate(lake, fact):
    scores_df = churn.train(lake, fact, JUNE)
    holdout = scores_df.where("churned IS NOT NULL").toArrow().to_pandas()
    churned, retained = (
        holdout.churn_probability[holdout.churned == c].values for c in (True, False)
    )
    auc = (
        np.mean(churned[:, None] > retained) + np.mean(churned[:, None] == retained) / 2
    )

    assert auc >= 0.65
    assert holdout.churn_probability.mean() == pytest.approx(
        holdout.churned.mean(), abs=0.04
    )
    assert read_model_report(lake, churn).area_under_roc == pytest.approx(auc, abs=0.01)
    assert_same_rows(churn.score(lake, fact, JUNE), scores_df.where("churned IS NULL"))


def test_churn_features_do_not_leak_future_data(fact):
    def build_march_features(as_of):
        return (
            churn.examples(fact, as_of)
            .where("metric_month = '2026-03-01'")
            .drop("churned")
        )

    assert_same_rows(
        build_march_features(JUNE), build_march_features(parse_date("2026-03-31"))
    )


def test_imputed_priorities_beat_majority_class_baseline(lake, tickets):
    predictions_df = priority.train(lake, tickets, JUNE)
    holdout = predictions_df.where("priority_class <> 'Unknown'").toArrow().to_pandas()
    accuracy = np.mean(holdout.priority_class == holdout.predicted_priority)

    assert accuracy >= holdout.priority_class.value_counts(normalize=True).max() + 0.15
    assert read_model_report(lake, priority).accuracy == pytest.approx(accuracy)
    unknown_df = predictions_df.where("priority_class = 'Unknown'")
    assert_same_rows(
        priority.score(lake, tickets, parse_date("9999-01-01")), unknown_df
    )


def test_holdout_priorities_do_not_leak_into_training(lake, tickets):
    is_high_or_medium = F.upper("priority").isin("HIGH", "MEDIUM")
    masked = F.when(is_held_out() & is_high_or_medium, "Low").otherwise(
        F.col("priority")
    )
    assert_same_rows(
        priority.train(lake, tickets.withColumn("priority", masked), JUNE).drop(
            "priority_class"
        ),
        priority.train(lake, tickets, JUNE).drop("priority_class"),
    )
    assert len(retired_model_folders(lake, priority.NAME)) == 1


def test_estimated_hours_beat_median_baseline(lake, tickets):
    estimates_df = hours.train(lake, tickets, JUNE)
    holdout = estimates_df.where("resolution_time_hours > 0").toArrow().to_pandas()
    actual = holdout.resolution_time_hours.astype(float)
    training_df = tickets.where("resolution_time_hours > 0").where(~is_held_out())
    median = training_df.agg(F.median("resolution_time_hours")).first()[0]
    mae = np.mean(abs(actual - holdout.estimated_hours))

    assert mae <= 0.9 * np.mean(abs(actual - median))
    assert read_model_report(lake, hours).mean_absolute_error == pytest.approx(mae)
    unresolved_df = estimates_df.where("resolution_time_hours IS NULL")
    assert_same_rows(
        hours.score(lake, tickets, parse_date("9999-01-01")), unresolved_df
    )


def test_holdout_hours_do_not_leak_into_training(lake, tickets):
    label_col = "resolution_time_hours"
    masked = F.when(is_held_out() & (F.col(label_col) > 0), 1).otherwise(
        F.col(label_col)
    )
    assert_same_rows(
        hours.train(lake, tickets.withColumn(label_col, masked), JUNE).drop(label_col),
        hours.train(lake, tickets, JUNE).drop(label_col),
    )


def test_segments_are_compact_and_have_stable_ids(lake, fact):
    segments_df = segments.train(lake, fact, JUNE)
    assignments = segments_df.toArrow().to_pandas()
    log_features = np.log1p(
        assignments[["mrr", "support_load", "priority_tickets"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(assignments.segment).mean()
    sq_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(sq_distances.argmin(axis=1) == assignments.segment) >= 0.95
    assert (
        sq_distances[range(len(assignments)), assignments.segment].sum()
        <= 0.4 * (scaled.values**2).sum()
    )
    assert_same_rows(segments.score(lake, fact, JUNE), segments_df)


def test_recommends_expected_tier_for_each_account_profile(spark):
    # Monthly amount, start date, support hours, churn probability, expected recommendation.
    accounts = {
        "quiet": (10, "2025-01-01", 0, 0.1, "basic_support"),
        "committed": (10, "2025-01-01", 90, 0.1, "premium_support"),
        "leaving": (10, "2025-01-01", 90, 0.9, "lower_touch_plan"),
        "newcomer": (10, "2026-05-01", 90, 0.1, "renegotiate_contract"),
        "absent": (10, "2025-01-01", 90, 0.1, "renegotiate_contract"),
        "keen newcomer": (10, "2026-05-01", 90, 0.1, "premium_support"),
        "large and leaving": (100, "2025-01-01", 400, 0.9, "renegotiate_contract"),
        "large and busy": (100, "2025-01-01", 300, 0.1, "premium_support"),
    }
    raw_tables = dumps(
        spark,
        [company(name) for name in [*accounts, "prospect"]],
        [subscription("S", name, *account[:2]) for name, account in accounts.items()],
        [
            ticket("T", name, "2026-06-01", account[2])
            for name, account in accounts.items()
        ],
    )
    churn_scores_df = make_df(
        spark,
        "company_id string, metric_month date, churn_probability double",
        [
            (name, parse_date("2026-06-01"), account[3])
            for name, account in accounts.items()
        ],
    )
    usage_df = make_df(
        spark,
        "company_id string, metric_month date, seats long, active_seats long",
        [
            ("absent", parse_date("2026-04-01"), 10, 1),
            ("keen newcomer", parse_date("2026-06-01"), 10, 6),
        ],
    )
    fact_df = gold.build_fact(silver.derive_layer(raw_tables, JUNE), JUNE)
    recommendations_df = tiers.recommend(fact_df, churn_scores_df, JUNE, use=usage_df)
    assert dict(
        recommendations_df.select("company_id", "recommendation").collect()
    ) == {name: account[4] for name, account in accounts.items()}


@pytest.mark.parametrize("book", ["odd", "empty"])
def test_every_paying_company_gets_one_recommendation(spark, books, book):
    recommendations_df = NAMED_QUERIES["support_tier_recommendation"](
        spark, books[book]
    )
    paying_companies_sql = f"""
        SELECT company_id FROM ({load_definition("gold_company_monthly_metrics")})
        WHERE metric_month = DATE '2026-06-01' AND mrr > 0
    """
    company_ids_df = recommendations_df.where("recommendation IS NOT NULL").select(
        "company_id"
    )
    assert_same_rows(company_ids_df, run_sql(books[book], paying_companies_sql))
