"""Tests comparing the skew-resistant operators with brute-force results on skewed data."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from revload.functions.ordering import sort_key
from revload.operators import components, distributions, joins, ranking
from tests.books import make_df
from tests.results import sort_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("fits", [True, False], ids=["broadcast", "salted"])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, settings, monkeypatch, draw, how, fits
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10**6 if fits else 100)
    rows = [
        (draw.choice(["hot"] * 4 + [None, "a", "b", "c"]), n % 3) for n in range(200)
    ]
    lookup = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("z", 5)]
    result_df = joins.lookup_join(
        make_df(spark, "key string, n int", rows).repartition(5),
        make_df(spark, "key string, value int", lookup),
        ["key"],
        how,
    )
    matched = [(*row, value) for row in rows for key, value in lookup if key == row[0]]
    unmatched = [row for row in rows if row[0] not in dict(lookup)]
    expected = {
        "inner": matched,
        "left": matched + [(*row, None) for row in unmatched],
        "left_semi": [row for row in rows if row[0] in dict(lookup)],
        "left_anti": unmatched,
    }
    assert collect_sorted_rows(result_df) == sort_rows(expected[how])
    assert ("Broadcast" in get_physical_plan(result_df)) == fits


def test_salted_join_distributes_identical_rows_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.shuffle.partitions", 32)
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=32).select(join_key)
    joined_df = joins.salted_join(skewed_df, skewed_df.distinct(), ["key"], "inner")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_top_n_overall_and_per_key(spark, draw):
    rows = [
        (draw.choice(["hot", "hot", "b", None]), draw.randrange(9), n)
        for n in range(300)
    ]
    df = make_df(spark, "key string, score int, id int", rows).repartition(5)
    order = sort_key(-F.col("score"), "id")
    ranked = sorted(rows, key=lambda row: (-row[1], row[2]))
    by_key = [[row for row in ranked if row[0] == key] for key in ("hot", "b", None)]

    assert collect_sorted_rows(ranking.first_per_key(df, ["key"], order)) == sort_rows(
        g[0] for g in by_key
    )
    assert collect_sorted_rows(ranking.top_n(df, order, 4, "rank")) == [
        (rank, *row) for rank, row in enumerate(ranked[:4], start=1)
    ]
    top_per_key_df = ranking.top_n_per_key(df, ["key"], order, 3, "rank")
    assert collect_sorted_rows(top_per_key_df) == sort_rows(
        (*row, rank) for group in by_key for rank, row in enumerate(group[:3], start=1)
    )
    assert "3, Partial" in get_physical_plan(top_per_key_df)


@pytest.mark.parametrize("size", [0, 1, 500])
def test_cumulative_sums_span_range_partitions(spark, settings, draw, size):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (n, Decimal(draw.choice([0, 0, draw.randint(-500, 900)])) / 100)
        for n in range(size)
    ]
    result_df = ranking.with_cumulative_sums(
        make_df(spark, "id int, load decimal(20,2)", rows),
        [F.desc("load"), F.asc("id")],
        ["load"],
    )
    ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(load for _, load in ranked))
    expected = [
        (*row, n + 1, running_totals[n], running_totals[-1])
        for n, row in enumerate(ranked)
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_connected_components_handle_long_chains_and_large_hubs(spark, draw):
    chain = draw.sample(range(1_000, 2_000), 150)
    rows = [
        (node, f"link {n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    rows += [(node, "hub") for node in range(2_000, 2_300)] * 2
    rows += [(draw.randrange(120), f"name {draw.randrange(130)}") for _ in range(150)]
    rows += [(5_000, None), (5_001, None)]

    roots = {node: node for node, _ in rows}
    for label in {label for _, label in rows} - {None}:
        merged = {roots[node] for node, node_label in rows if node_label == label}
        roots = {
            node: min(merged) if root in merged else root
            for node, root in roots.items()
        }

    df = make_df(spark, "node int, label string", rows)
    result_df = components.link_by_shared_label(df, "node", "label")
    assert collect_sorted_rows(result_df) == sort_rows(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_percentiles_are_exact_across_bins(spark, draw):
    groups = {
        "spread": [Decimal(draw.randint(-(10**6), 10**6)) / 100 for _ in range(400)],
        "ties": [Decimal(draw.choice([2, 2, 2, 1_000, 999])) for _ in range(100)],
        "single": [Decimal("0.01")],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "most": 100}
    df = make_df(spark, "key string, value decimal(10,2)", rows)

    def compute_expected(values):
        ranks = [
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        ]
        return [sorted(values)[rank - 1] for rank in ranks]

    assert collect_sorted_rows(
        distributions.exact_percentiles(df, ["key"], "value", percentiles)
    ) == sort_rows(
        (key, len(values), *compute_expected(values)) for key, values in groups.items()
    )


def test_outlier_clipping_iterates_until_convergence(spark, draw):
    outliers = [Decimal(10) ** power for power in range(2, 8)] + [Decimal("0.01")]
    groups = {
        "tailed": [Decimal(f"{draw.lognormvariate(2, 0.5):.2f}") for _ in range(300)]
        + outliers,
        "equal": [Decimal("3.30")] * 20,
        "nearly equal": [Decimal("99999999.99")] * 30 + [Decimal("99999999.98")],
    }

    def compute_expected(values):
        inliers, previous = values, None
        while inliers != previous:
            log_values = [math.log(value) for value in inliers]
            mean, threshold = statistics.mean(log_values), 3 * statistics.pstdev(
                log_values
            )
            inliers, previous = [
                v for v in inliers if abs(math.log(v) - mean) <= threshold
            ], inliers
        dropped = list((Counter(values) - Counter(inliers)).elements())
        return len(values), len(dropped), min(inliers), max(inliers), sum(dropped)

    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, "key string, value decimal(10,2)", rows)
    result_df = distributions.clip_log_outliers(df, "key", [*groups, "absent"], "value")
    assert collect_sorted_rows(result_df) == sort_rows(
        (key, *compute_expected(values)) for key, values in groups.items()
    )
