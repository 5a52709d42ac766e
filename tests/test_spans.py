"""Test the span operators against brute-force span-to-point and span-to-span comparisons."""

import random

import pytest

from revload.operators import spans
from revload.operators.spans import OPEN_END
from tests.books import make_df
from tests.results import sort_rows, collect_sorted_rows

KEYS = ["reseller", "sparse", "single"]
POINTS = range(-70, 330)


@pytest.fixture(scope="module")
def rows():
    """Return (key, first, last, value) rows with duplicates, open ends, single points and negative bounds."""
    rng = random.Random(3)

    def make_random_span(key, lengths):
        first = rng.randint(-60, 200)
        return (
            key,
            first,
            min(first + rng.choice(lengths), OPEN_END),
            rng.randrange(100),
        )

    generated = [
        make_random_span("reseller", [0, 1, 5, 31, 32, 90, 2 * OPEN_END])
        for _ in range(120)
    ]
    generated += [make_random_span("sparse", [0, 3, 10]) for _ in range(25)]
    return [
        *generated,
        *generated[::9],
        ("single", 4, 4, 1),
        ("single", 5, 9, 2),
        ("single", 11, 11, 3),
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_df(spark, "key string, first int, last int, value int", rows)


def values_at(rows, key, point):
    return [
        value
        for row_key, first, last, value in rows
        if row_key == key and first <= point <= last
    ]


def test_active_minimum_matches_brute_force_at_every_point(table, rows):
    segments_df = spans.sum_active_spans(table, ["key"], [])
    actual = collect_sorted_rows(
        spans.with_active_minimum(segments_df, table, ["key"], "value").drop("spans")
    )
    for key in KEYS:
        for point in POINTS:
            assert (
                values_at(actual, key, point) == sorted(values_at(rows, key, point))[:1]
            )


@pytest.mark.parametrize("busy", [(-60, 200), (0, 0), (5_000, 9_000)])
def test_range_join_returns_active_totals_regardless_of_dense_range_hint(
    spark, table, rows, busy
):
    points = [(key, point) for key in [*KEYS, "stranger"] for point in POINTS]
    result_df = spans.join_covering_span(
        make_df(spark, "key string, at int", [*points, ("reseller", None)]),
        "at",
        spans.sum_active_spans(table, ["key"], ["value"]),
        ["key"],
        busy,
    )
    active_values = {point: values_at(rows, *point) for point in points} | {
        ("reseller", None): []
    }
    assert collect_sorted_rows(result_df) == sort_rows(
        (*point, len(values), sum(values)) if values else (*point, None, None)
        for point, values in active_values.items()
    )


def test_overlap_counts_include_duplicates_and_exclude_self(table, rows):
    expected = {
        (
            key,
            first,
            last,
            sum(
                k == key and start <= last and first <= end for k, start, end, _ in rows
            )
            - 1,
        )
        for key, first, last, _ in rows
    }
    assert collect_sorted_rows(spans.overlap_counts(table, ["key"])) == sort_rows(
        expected
    )


def test_adjacent_spans_form_one_contiguous_run(table, rows):
    covered = {
        key: {point for point in POINTS if values_at(rows, key, point)} for key in KEYS
    }

    def find_expected_run(key, first):
        uncovered = set(POINTS) - covered[key]
        start = max(point for point in uncovered if point < first) + 1
        end = min((point - 1 for point in uncovered if point > first), default=OPEN_END)
        return (
            start,
            min(
                (start - point - 1 for point in covered[key] if point < start),
                default=None,
            ),
            end,
        )

    result_df = spans.with_contiguous_run(table, ["key"])
    assert result_df.columns == [*table.columns, "run_first", "gap", "run_last"]
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, *find_expected_run(*row[:2])) for row in rows
    )
