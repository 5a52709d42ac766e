"""Test cross-polytope LSH nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from revload.llm import neighbours, queries
from revload.llm.cross_polytope import CrossPolytopeTables, hadamard
from revload.llm.neighbours import SearchConfig
from tests.llm.corpora import read_rows, table
from tests.results import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:k], 1)
        ]
    return results


def assert_recall(actual, vectors, query_ids, k=10):
    expected = brute_force_neighbours(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert sorted(actual, key=lambda row: (row[0], row[3], row[2])) == actual
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_fast_transform_matches_hadamard_matrix():
    signs = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert hadamard(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_start_at_primary_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    tables = CrossPolytopeTables(np.zeros(6), tables=2, bits=6)
    buckets = tables.probe(vectors, 64)
    assert (buckets[:, :, :1] == tables.probe(7 * vectors, 1)).all()
    assert (buckets[:, :, :5] == tables.probe(vectors, 5)).all()
    assert (np.sort(buckets.reshape(50, -1)) == np.arange(128)).all()


@pytest.mark.parametrize("shape", ["clusters", "uneven_lengths", "hot_vector"])
def test_recall_generalizes_beyond_sampled_queries(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2_400, 20))
    if shape == "clusters":
        points += 4 * rng.normal(size=(30, 20))[rng.integers(30, size=2_400)] + 50
    elif shape == "uneven_lengths":
        points *= rng.uniform(0.1, 5, size=(2_400, 1))
    else:
        points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()), SCHEMA)
    config = SearchConfig(sample_size=50, bucket_rows=20, tile_rows=300)
    result_df = neighbours.nearest(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
    )
    assert_recall(collect_sorted_rows(result_df), vectors, range(0, 2_400, 20))


def test_tiled_search_covers_all_pairs_and_breaks_ties_by_smaller_id(spark):
    points = np.random.default_rng(2).integers(1, 4, size=(150, 3)).astype(float)
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()), SCHEMA)
    actual = collect_sorted_rows(
        neighbours.exact_nearest(
            vectors_df, vectors_df, SearchConfig(k=4, tile_rows=40)
        )
    )
    assert [row[:3] for row in actual] == [
        row[:3] for row in brute_force_neighbours(vectors, vectors, 4)
    ]


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-2.0, 4.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    invalid_vectors.append([1.0] * 3_000)
    vectors_df = table(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 3)], SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS score", "4 AS rank"
    )
    result_df = neighbours.nearest(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 0.0), (0, 2, 1, 5.0)]


def test_empty_tables_return_no_rows(spark):
    single_row_df = table(spark, [(0, [1.0])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert collect_sorted_rows(neighbours.nearest(vectors_df, queries_df)) == []


def test_query_meets_recall_target(spark, books):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(books["large"], "embeddings")
    }
    result_df = queries.nearest_embeddings(spark, books["large"])
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_recall(
        collect_sorted_rows(result_df),
        vectors,
        sorted(i for i in vectors if i % 100 == 0),
    )
