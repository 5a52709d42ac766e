"""Tests for the shared column expressions, checked against plain Python results."""

import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from revload.functions import dates, ratios, telemetry
from revload.functions.ordering import sort_key
from tests.books import parse_date, make_df, parse_timestamp, number
from tests.results import sort_rows, collect_sorted_rows

RATIO_SCHEMA = "top decimal(33,2), bottom decimal(30,2)"


def test_day_and_month_boundaries_use_utc(spark):
    timestamps = [
        "0001-01-01",
        "1969-12-31 23:59:59.999999",
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "9999-12-31 23:59:59",
    ]
    result_df = make_df(
        spark, "at timestamp", [(parse_timestamp(ts),) for ts in timestamps]
    ).select(
        dates.utc_day("at"),
        dates.month_start(dates.month_number(dates.utc_day("at"))),
        dates.utc_midnight(dates.utc_month("at")),
    )
    assert collect_sorted_rows(result_df) == [
        (
            parse_date(ts[:10]),
            parse_date(f"{ts[:7]}-01"),
            parse_timestamp(f"{ts[:7]}-01"),
        )
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("later", "expected"), [(0, "2026-01-01"), (-1, "2025-12-01"), (23, "2027-12-01")]
)
def test_month_offset_crosses_year_boundaries(later, expected):
    assert dates.first_of_month(parse_date("2026-01-31"), later) == parse_date(expected)


def test_percentages_round_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (41, 160),
        (-41, 160),
        (41, -160),
        (1, 3),
        (0.01, 99_999_999.99),
        (999_999.99, 1),
    ]
    pairs += [(1_000_000, 1), (10**15, 0.01)]
    pairs += [
        (rng.randint(-(10**6), 10**6) / 100, rng.randint(1, 4_000) / 4)
        for _ in range(300)
    ]
    pairs = [
        (number(numerator), number(denominator)) for numerator, denominator in pairs
    ]

    def expected_percent(numerator, denominator):
        exact = Fraction(numerator) / Fraction(denominator) * 10_000
        hundredths = math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)
        return Decimal(hundredths) / 100 if abs(hundredths) < 10**10 else None

    percent_col = ratios.rounded_percent(F.col("top"), F.col("bottom"))
    result_df = make_df(spark, "top decimal(23,2), bottom decimal(20,2)", pairs).select(
        "*", percent_col
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*pair, expected_percent(*pair)) for pair in pairs
    )


def test_exact_ratio_orders_values_beyond_double_precision(spark):
    large = 10**17
    ascending = [
        (-2, 3),
        (-1, 3),
        (1, 3),
        (large, large + 1),
        (large + 1, large + 2),
        (1, 1),
        (3, 2),
    ]
    pairs = [
        (number(numerator), number(denominator)) for numerator, denominator in ascending
    ]
    ratio_col = ratios.exact_ratio(F.col("top"), F.col("bottom"))
    assert (
        make_df(spark, RATIO_SCHEMA, pairs[::-1]).orderBy(ratio_col).collect() == pairs
    )


def test_equivalent_ratios_compare_equal(spark):
    pairs = [
        (number(numerator), number(denominator))
        for numerator, denominator in [(0.1, 0.3), (1, 3), (0.07, 0.21)]
    ]
    ratio_col = ratios.exact_ratio(F.col("top"), F.col("bottom"))
    assert make_df(spark, RATIO_SCHEMA, pairs).select(ratio_col).distinct().count() == 1


def test_is_toxic_requires_positive_revenue_and_cost_ratio_above_threshold(spark):
    cases = [(30, 100, False), (30.01, 100, True), (0.03, 0.1, False)]
    cases += [(5, 0, False), (5, -1, False)]
    pairs = [(number(cost), number(revenue)) for cost, revenue, _ in cases]
    result_df = make_df(spark, RATIO_SCHEMA, pairs).select(
        ratios.is_toxic(F.col("top"), F.col("bottom"))
    )
    assert [is_toxic for (is_toxic,) in result_df.collect()] == [
        is_toxic for *_, is_toxic in cases
    ]


def test_sort_key_orders_nulls_last_in_every_column(spark):
    ascending = list(itertools.product([1, 2, None], ["", "B", "a", None]))
    df = make_df(spark, "first int, second string", ascending[::-1])
    assert df.orderBy(sort_key("first", "second")).collect() == ascending


def test_parses_telemetry(spark):
    # Synthetic payloads, some deliberately malformed. Each case is (raw text, is JSON object,
    # parsed priority, priority class, priority extracted from the raw text).
    cases = [
        ('{"priority": "High"}', True, "High", "High", "High"),
        (' {"os": "x", "priority":"low"} ', True, "low", "Low", "Low"),
        ('{"priority": " Low "}', True, " Low ", "Unknown", "Low"),
        ('{"priority": "\\u0048igh"}', True, "High", "High", None),
        ('{"priority": 1}', True, "1", "Unknown", None),
        ('{"priority": null}', True, None, "Unknown", None),
        ('{"Priority": "MEDIUM"}', True, None, "Unknown", "Medium"),
        ('{"client": {"priority": "High"}}', True, None, "Unknown", "High"),
        (
            '{"log": "' + "x" * 50_000 + '", "priority": "Low"}',
            True,
            "Low",
            "Low",
            "Low",
        ),
        ('{"priority": "High", "os": "Sl', False, None, "Unknown", "High"),
        ('[{"priority": "High"}]', False, None, "Unknown", "High"),
        ("priority=highest; priority: 'low'", False, None, "Unknown", "Low"),
        (" ", False, None, "Unknown", None),
        (None, False, None, "Unknown", None),
    ]
    priority_col = telemetry.parse_telemetry("text")["priority"]
    result_df = make_df(spark, "text string", [case[:1] for case in cases]).select(
        "text",
        telemetry.is_json_object(telemetry.inspect_telemetry("text")),
        priority_col,
        telemetry.priority_class(priority_col),
        telemetry.extract_priority("text"),
    )
    assert result_df.collect() == cases
