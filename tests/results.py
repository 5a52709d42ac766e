"""Helpers to collect Spark and DuckDB results and compare them regardless of row order."""

import inspect
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from revload.models import queries as model_queries
from revload.plans import queries as plan_queries
from revload.quality import queries as quality_queries
from revload.reports import queries as report_queries
from revload.streaming import queries as stream_queries
from tests.books import EXTRACT_SCHEMAS

NAMED_QUERIES = {
    name: function
    for module in (
        plan_queries,
        quality_queries,
        report_queries,
        model_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

# These queries have no exact result. test_estimates.py and test_models.py check their bounds.
APPROXIMATE_QUERIES = {
    "approx_source_profile",
    "approx_ticketing_companies",
    "approx_toxic_score_quantiles",
    "churn_risk_model",
    "company_segments",
    "open_ticket_hours_estimate",
    "priority_imputation",
    "support_tier_recommendation",
}


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the extracts in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in EXTRACT_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows):
    def sort_key(value):
        return (
            value is None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(found, expected):
    found = collect_sorted_rows(found)
    expected = collect_sorted_rows(expected)
    for found_row, expected_row in zip(found, expected):
        if not all(map(_agree, found_row, expected_row)):
            assert found_row == expected_row
    assert len(found) == len(expected)


def _agree(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
