"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Each row is hashed to one bucket per table, and each query to the buckets it probes. Spark groups
them by bucket, tasks rerank by exact distance, and a window keeps each query's top results. The
probe count is tuned on the data: a sample of queries is answered by brute force, and the count is
raised until that sample reaches the target recall.

Buckets are split into tiles of bounded size regardless of skew, so no rows or queries are dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.arrays import list_array
from revload.llm.corpus import bounded_sample
from revload.llm.cross_polytope import CrossPolytopeTables
from revload.llm.workers import make_batch_udf, ship_package
from revload.operators.ranking import top_n_per_key
from revload.operators.stacking import union_all
from revload.sources.scratch import frees_intermediates, materialize

_MAX_WORKING_ELEMENTS = 2**21
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``k`` neighbours at a target ``recall``.

    Recall is measured on at most ``sample_size`` queries. The index has ``tables`` hash tables with
    about ``bucket_rows`` rows per bucket, centred on the mean of ``sample_size`` rows. Each tile
    holds up to about ``tile_rows`` rows and the same number of queries.
    """

    k: int = 10
    recall: float = 0.96
    sample_size: int = 256
    tables: int = 4
    bucket_rows: int = 256
    tile_rows: int = 2_000
    seed: int = 0


@frees_intermediates
def nearest(
    rows: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact distance as ``score``. Ties go to the smaller id, and a query never
    matches its own id. Queries with fewer than ``k`` candidates fall back to brute force, so fewer
    results are returned only when the table itself is too small.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or have a null or
    non-finite component. Vectors may have any dimension, but are compared only with vectors of the
    same dimension. Duplicate rows count once, other columns are ignored, and empty inputs give an
    empty result.
    """
    rows, queries = _cap_duplicate_vectors(rows, search.k), materialize(
        _filter_valid_vectors(queries).distinct()
    )
    if rows.isEmpty() or queries.isEmpty():
        return _brute_force(rows, queries, search)
    tables = _fit_tables(rows, search)
    probes = _tune_probe_count(tables, rows, queries, search)

    def explode_buckets(vectors: DataFrame, n_probes: int) -> DataFrame:
        bucket_udf = make_batch_udf(
            rows.sparkSession, partial(_assign_buckets, tables, n_probes), "array<long>"
        )
        return vectors.withColumn("bucket", F.explode(bucket_udf(F.col("vector"))))

    results = materialize(
        _rerank(explode_buckets(rows, 1), explode_buckets(queries, probes), search)
    )
    complete_ids = results.filter(F.col("rank") == search.k).select(
        F.col("query_id").alias("id")
    )
    fallback_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if fallback_queries.isEmpty():
        return results
    complete_results = results.join(
        complete_ids.withColumnRenamed("id", "query_id"), "query_id", "left_semi"
    )
    return complete_results.unionByName(_brute_force(rows, fallback_queries, search))


def exact_nearest(
    rows: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Compute the exact result that :func:`nearest` approximates, using blocked brute force."""
    return _brute_force(
        _cap_duplicate_vectors(rows, search.k),
        _filter_valid_vectors(queries).distinct(),
        search,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return (
        vectors.filter(is_valid)
        .select(F.col("vec_id").cast("long"), vector)
        .toDF("id", "vector")
    )


def _cap_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, as no others can be in a top ``k``."""
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    capped = (
        _filter_valid_vectors(rows)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    return materialize(capped.select("id", "vector").distinct())


def _fit_tables(rows: DataFrame, search: SearchConfig) -> CrossPolytopeTables:
    n_rows, max_dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = sorted(bounded_sample(rows, "id", search.sample_size).collect())
    centroid = np.zeros(max_dim)
    for row in sample:
        centroid[: len(row.vector)] += np.array(row.vector) / len(sample)
    bits = round(math.log2(n_rows / search.bucket_rows))
    return CrossPolytopeTables(centroid, search.tables, bits, search.seed)


@frees_intermediates
def _tune_probe_count(
    tables: CrossPolytopeTables,
    rows: DataFrame,
    queries: DataFrame,
    search: SearchConfig,
) -> int:
    """Return the minimum probes per table needed to reach the target recall on a query sample."""
    sample = materialize(bounded_sample(queries, "id", search.sample_size))
    query_vectors = sample.toDF("query_id", "query")
    ground_truth = materialize(
        _brute_force(rows, sample, search).join(query_vectors, "query_id")
    )
    pairs = (
        rows.toDF("vec_id", "neighbour")
        .join(F.broadcast(ground_truth), "vec_id")
        .toArrow()
    )
    if not len(pairs):
        return 1
    neighbour_buckets = _probe(tables, 1, pairs["neighbour"].combine_chunks())
    probes = 1
    while True:
        query_buckets = _probe(tables, probes, pairs["query"].combine_chunks())
        recalls = np.logical_or.accumulate(
            (query_buckets == neighbour_buckets).any(axis=1), axis=1
        ).mean(axis=0)
        if recalls[-1] >= min(search.recall, 1):
            return int(np.argmax(recalls >= min(search.recall, 1))) + 1
        probes *= 2


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(indices, matrix)`` for each group of vectors with the same dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        values = vectors.take(indices).flatten().cast(pa.float64()).to_numpy()
        yield indices, values.reshape(-1, dim)


def _probe(tables: CrossPolytopeTables, probes: int, vectors: pa.Array) -> np.ndarray:
    buckets = np.empty((len(vectors), tables.tables, probes), np.int64)
    for indices, matrix in _group_by_dimension(vectors):
        batch_size = max(1, _MAX_WORKING_ELEMENTS // (4 * probes * matrix.shape[1]))
        for start in range(0, len(indices), batch_size):
            batch = slice(start, start + batch_size)
            buckets[indices[batch]] = tables.probe(matrix[batch], probes)
    return buckets


def _assign_buckets(
    tables: CrossPolytopeTables, probes: int, vectors: pa.Array
) -> pa.Array:
    offsets = np.arange(len(vectors) + 1) * tables.tables * probes
    return list_array(offsets, _probe(tables, probes, vectors).ravel())


def _brute_force(
    rows: DataFrame, queries: DataFrame, search: SearchConfig
) -> DataFrame:
    """Search exhaustively by assigning all rows and queries to a single bucket.

    Queries are repartitioned first because each is replicated to every row block.
    """
    repartitioned = queries.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "id"
    )
    return _rerank(
        *(df.withColumn("bucket", F.lit(0)) for df in (rows, repartitioned)), search
    )


def _rerank(rows: DataFrame, queries: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among the rows that share a bucket with it."""
    ship_package(rows.sparkSession)
    tagged_dfs = (
        rows.withColumn("asks", F.lit(False)),
        queries.withColumn("asks", F.lit(True)),
    )
    combined = union_all(*tagged_dfs).withColumn("length", F.size("vector"))
    block_counts = materialize(
        combined.groupBy("bucket", "length")
        .agg(
            F.ceil(F.count_if(~F.col("asks")) / search.tile_rows).alias("row_blocks"),
            F.ceil(F.count_if("asks") / search.tile_rows).alias("query_blocks"),
        )
        .filter((F.col("row_blocks") > 0) & (F.col("query_blocks") > 0))
    )

    def assign_blocks(count_col: str, is_hashed_side: Column) -> Column:
        block = F.array(F.pmod(F.xxhash64("id"), count_col))
        return F.explode(
            F.when(is_hashed_side, block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    candidates = (
        combined.join(block_counts, ["bucket", "length"])
        .withColumn("row_block", assign_blocks("row_blocks", ~F.col("asks")))
        .withColumn("query_block", assign_blocks("query_blocks", F.col("asks")))
        .drop("row_blocks", "query_blocks")
        .groupBy("bucket", "length", "row_block", "query_block")
        .applyInArrow(lambda tile: _nearest_in_tile(search.k, tile), _NEIGHBOUR_SCHEMA)
        .distinct()
    )
    ranked = top_n_per_key(
        candidates, ["query_id"], F.struct("score", "vec_id"), search.k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _nearest_in_tile(k: int, tile: pa.Table) -> pa.Table:
    """Return each query's ``k`` nearest rows within one tile.

    A matrix product selects candidates, with a tolerance for rounding error. Exact distances are
    then computed from the vector differences.
    """
    [(_, vectors)] = _group_by_dimension(tile["vector"].combine_chunks())
    ids = tile["id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    queries = vectors[is_query]
    rows = vectors[~is_query]
    query_ids = ids[is_query]
    row_ids = ids[~is_query]
    sq_norms = np.square(vectors).sum(axis=1)
    approx_scores = sq_norms[~is_query] - 2 * queries @ rows.T
    is_self_match = query_ids[:, None] == row_ids
    approx_scores[is_self_match] = np.inf
    kth = min(k, len(rows)) - 1
    cutoffs = (
        np.partition(approx_scores, kth, axis=1)[:, [kth]] + 1e-10 * sq_norms.max()
    )
    query_idx, row_idx = np.nonzero(~(approx_scores > cutoffs) & ~is_self_match)

    scores = np.empty(len(query_idx))
    batch_size = max(1, _MAX_WORKING_ELEMENTS // vectors.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.sqrt(
            np.square(queries[query_idx[batch]] - rows[row_idx[batch]]).sum(axis=1)
        )
    order = np.lexsort([row_ids[row_idx], scores, query_idx])
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )
