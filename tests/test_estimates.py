"""Tests that approximate queries stay within their error bounds of the exact results."""

import math

import pytest

from revload.definitions import load_definition
from revload.schemas import ENTITIES
from tests.results import NAMED_QUERIES, collect_sorted_rows, run_sql

pytestmark = pytest.mark.parametrize("book", ["large", "odd", "empty"])


def pair_estimates_with_exact(spark, data_dir, query_name, exact_sql, num_exact_cols):
    """Assert that the leading columns match, then pair each row's estimates with exact values."""
    approx_rows = collect_sorted_rows(NAMED_QUERIES[query_name](spark, data_dir))
    exact_rows = collect_sorted_rows(run_sql(data_dir, exact_sql))
    assert [row[:num_exact_cols] for row in approx_rows] == [
        row[:num_exact_cols] for row in exact_rows
    ]
    return [
        (approx[num_exact_cols:], exact[num_exact_cols:])
        for approx, exact in zip(approx_rows, exact_rows)
    ]


def test_approx_distinct_count_per_column(spark, books, book):
    sql = " UNION ALL ".join(
        f"""SELECT '{entity.raw_table}', '{column}', count(*), count(*) - count({column}),
            count(DISTINCT {column}) FROM {entity.raw_table}"""
        for entity in ENTITIES
        for column in entity.columns
    )
    for (estimate,), (exact,) in pair_estimates_with_exact(
        spark, books[book], "approx_source_profile", sql, 4
    ):
        assert estimate == pytest.approx(exact, rel=0.03)


def test_approx_companies_with_tickets_per_month_and_trailing_year(spark, books, book):
    sql = f"""
        SELECT DISTINCT industry, ticket_month, count(*) OVER one_month,
            count(DISTINCT company_id) OVER one_month, count(DISTINCT company_id) OVER one_year
        FROM ({load_definition("parsed_tickets")})
        JOIN ({load_definition("silver_companies")}) USING (company_id)
        WHERE ticket_month IS NOT NULL
        WINDOW one_month AS (PARTITION BY industry, ticket_month),
            one_year AS (
                PARTITION BY industry ORDER BY ticket_month RANGE INTERVAL 11 MONTH PRECEDING
            )
    """
    for estimates, exact in pair_estimates_with_exact(
        spark, books[book], "approx_ticketing_companies", sql, 3
    ):
        assert estimates == pytest.approx(exact, rel=0.03)


def test_approx_toxic_score_quantiles(spark, books, book):
    sql = f"""
        SELECT industry, count(*), list_sort(list(support_load_score / mrr * 100))
        FROM ({load_definition("gold_company_monthly_metrics")})
        WHERE mrr <> 0 AND support_load_score <> 0
        GROUP BY industry
    """
    for estimates, (scores,) in pair_estimates_with_exact(
        spark, books[book], "approx_toxic_score_quantiles", sql, 2
    ):
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            min_rank = max(math.floor((quantile - 0.001) * len(scores)), 1)
            max_rank = math.ceil((quantile + 0.001) * len(scores))
            assert pytest.approx(estimate, rel=1e-9) in scores[min_rank - 1 : max_rank]
