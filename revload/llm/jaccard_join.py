"""Exact Jaccard self-join on word shingles, grouping near duplicates into connected components.

Documents that share a PartEnum signature form a bucket, and every similar pair shares a bucket.
Buckets are never expanded into pairs. Instead, documents are partitioned into cells of bounded
size. A task compares a tile of one or two cells exactly and returns a spanning forest of matches:

1. Compare documents within each cell, and compare the cells of a large group along a tree. This
   connects any number of duplicates with linear work.
2. For buckets that still span several components, compare the cells of documents outside the
   largest component against all cells of the bucket. This finds every remaining match that could
   merge components.

Shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from revload.llm.arrays import (
    HashIndex,
    combine_hashes,
    mix64,
    lengths_to_parent_indices,
    run_offsets,
)
from revload.llm.corpus import WORD_PATTERN, deterministic_uniform, sanitize_text
from revload.llm.partenum import BANDS, PartEnum
from revload.llm.shards import (
    ROWS_PER_SHARD,
    Batches,
    group_by_target,
    partition_round_robin,
    scatter,
    shard_count,
    assign_shards,
)
from revload.llm.workers import make_batch_udf, ship_package, slice_by_size
from revload.operators.components import connected_components
from revload.operators.joins import lookup_join, salted_join
from revload.operators.repeats import deduplicate_by_key
from revload.sources.scratch import frees_intermediates, materialize

BLOCK_BYTES = 2 * 2**20
MATRIX_CELLS = 2**22

# Minimum sample size for shard planning: total documents, and rows per shard.
SAMPLED_DOCUMENTS = 2_000
SAMPLED_PER_SHARD = 20


@dataclass(frozen=True)
class CellLimits:
    """Approximate cell size limits. They bound task memory and do not affect results."""

    documents: int = 400
    shingles: int = 1_000_000


def near_duplicate_classes(
    docs: DataFrame, scheme: PartEnum = PartEnum(), cell: CellLimits = CellLimits()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Each document becomes a set of word shingles, splitting on ASCII whitespace and lowercasing
    A-Z. A text with too few words is a single shingle. Two documents match if their Jaccard
    similarity is at least the threshold. ``component_id`` is the minimum ID in the document's
    connected component.

    Null, empty and blank texts match nothing, and long texts are not truncated. Rows with the same
    ID share a component. A row with a null ID matches nothing and has a null component.
    Other columns are ignored, and empty input produces an empty result.
    """
    size_udf = make_batch_udf(docs.sparkSession, partial(_set_sizes, scheme), "long")
    sizes = docs.select(
        F.col("doc_id").cast("long"), size_udf(sanitize_text()).alias("n_shingles")
    )
    roots = _find_component_roots(docs, scheme, cell).withColumnRenamed(
        "node", "doc_id"
    )
    return sizes.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: PartEnum = PartEnum(), cell: CellLimits = CellLimits()
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`near_duplicate_classes`.

    The row with the minimum ID is kept, with ties broken by minimum text. Rows with a null ID
    or no words belong to no group and are all kept.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("node"), F.struct("*").alias("row")
    )
    root_rows = lookup_join(
        rows,
        _find_component_roots(docs, scheme, cell).select("node"),
        ["node"],
        "left_anti",
    )
    return deduplicate_by_key(root_rows, "node", F.struct("row.text")).select("row.*")


def similar_pairs(
    docs: DataFrame, scheme: PartEnum = PartEnum(), cell: CellLimits = CellLimits()
) -> tuple[DataFrame, DataFrame]:
    """Return all :func:`near_duplicate_classes` matches as memberships and distinct-text pairs.

    The first DataFrame maps each row's ``doc_id`` to its ``representative``, the minimum ID with
    the same text. A row with no words or a null ID represents itself. The second has ``left_id`` <
    ``right_id`` and ``jaccard`` for each matching pair of representatives. Exact duplicates add no
    pairs, but the output is quadratic in the size of a near-duplicate group.
    """
    digests, distinct_texts = _deduplicate_texts(docs)
    representatives = distinct_texts.select("digest", F.col("node").alias("first"))
    members = salted_join(digests, representatives, ["digest"], "left").select(
        F.col("node").alias("doc_id"),
        F.coalesce("first", "node").alias("representative"),
    )
    tiles = _build_all_tiles(distinct_texts.select("node", "text"), scheme, cell)
    schema = "left_id long, right_id long, jaccard double"
    return members, tiles.applyInArrow(
        lambda tile: _find_tile_pairs(scheme, tile), schema
    )


def count_links(
    docs: DataFrame, scheme: PartEnum = PartEnum(), cell: CellLimits = CellLimits()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches.

    Exact duplicates are compared once and weighted by their count. Matches are summed per tile, so
    pairs are never shuffled. Rows with no words or a null ID have no matches; duplicate rows match
    each other. Other columns are ignored, and empty input produces an empty result.
    """
    digests, distinct_texts = _deduplicate_texts(docs)
    # One ID can have several texts, so use the text hash as the key.
    text_key = F.xxhash64("digest").alias("node")
    tiles = _build_all_tiles(
        distinct_texts.select(text_key, "text", "copies"), scheme, cell
    )
    counts = materialize(
        tiles.applyInArrow(
            lambda tile: _count_tile_links(scheme, tile), "node long, links long"
        )
        .union(distinct_texts.select(text_key, F.col("copies") - 1))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    keyed_docs = digests.select(F.col("node").alias("doc_id"), text_key)
    docs_with_counts = salted_join(keyed_docs, counts, ["node"], "left")
    return docs_with_counts.select(
        "doc_id", F.coalesce("links", F.lit(0)).alias("n_links")
    )


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest`` (null if unmatchable) and each text's min ID and ``copies``."""
    is_valid = F.col("node").isNotNull() & F.col("text").rlike(WORD_PATTERN)
    rows = _select_node_texts(docs).withColumn(
        "digest", F.when(is_valid, F.sha2("text", 256))
    )
    distinct_texts = rows.filter(is_valid).groupBy("digest")
    distinct_texts = distinct_texts.agg(
        F.min("node").alias("node"),
        F.first("text").alias("text"),
        F.count("*").alias("copies"),
    )
    return materialize(rows.drop("text")), materialize(distinct_texts)


def _build_all_tiles(
    texts: DataFrame, scheme: PartEnum, cell: CellLimits
) -> GroupedData:
    """Build tiles covering every pair of texts that share a bucket, regardless of component."""
    ship_package(texts.sparkSession)
    candidates = materialize(
        _initial_pending_buckets(materialize(_bucket_members(texts, scheme)))
    )
    return _group_by_tile(
        texts, _build_bucket_tiles(candidates, _assign_cells(candidates, cell))
    )


def _select_node_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )


@frees_intermediates
def _find_component_roots(
    docs: DataFrame, scheme: PartEnum, cell: CellLimits
) -> DataFrame:
    """Return ``node`` and ``root`` for every document connected to a smaller ID."""
    ship_package(docs.sparkSession)
    texts = _select_node_texts(docs).filter(F.col("node").isNotNull())
    members = materialize(_bucket_members(texts, scheme))
    cells = _assign_cells(_initial_pending_buckets(members), cell)
    roots = connected_components(_find_links(texts, _build_tree_tiles(cells), scheme))

    assignments = cells.join(roots, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        F.col("cell").alias("checked_in"),
    )
    pending = materialize(
        _pending_buckets(materialize(members.join(assignments, "node")))
    )
    if pending.isEmpty():
        return roots
    tiles = _build_bucket_tiles(pending, _assign_cells(pending, cell))
    return _merge_components(roots, _find_links(texts, tiles, scheme))


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components joined by new edges, running connected components on their roots only."""
    src_root = F.coalesce("first", "node")
    dst_root = F.coalesce("second", "root")
    merged = connected_components(
        edges.join(roots.toDF("node", "first"), "node", "left")
        .join(roots.toDF("root", "second"), "root", "left")
        .filter(src_root != dst_root)
        .select(
            F.greatest(src_root, dst_root).alias("node"),
            F.least(src_root, dst_root).alias("root"),
        )
    )
    remapped = roots.join(merged.toDF("root", "least"), "root", "left")
    return remapped.select(
        "node", F.coalesce("least", "root").alias("root")
    ).unionByName(merged)


def _bucket_members(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return (bucket, node, band) rows, dropping each document's most frequent spare signatures."""
    shards, hot = _plan_shards(texts, scheme)

    def find_shared_signatures(batches: Batches) -> Batches:
        for _, (signatures, nodes) in group_by_target(batches):
            yield _bucket_shared_signatures(hot, signatures, nodes)

    postings = partition_round_robin(
        scatter(texts, partial(_emit_postings, scheme, shards, hot), shards), shards
    )
    schema = "node long, band int, holders long, bucket long, signatures long"
    shared = postings.mapInArrow(find_shared_signatures, schema)
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("holders"), "bucket"
    )
    running_total = F.sum("signatures").over(frequency_window)
    return (
        shared.withColumn(
            "kept", running_total > F.lit(scheme.spares.tolist())[F.col("band")]
        )
        .filter("kept")
        .select("bucket", "node", "band")
        .distinct()
    )


@frees_intermediates
def _plan_shards(texts: DataFrame, scheme: PartEnum) -> tuple[int, HashIndex]:
    """Use a sample to choose the shard count and find hot signatures that would fill half a shard.

    There are at most twice as many hot signatures as shards. They only affect row routing.
    """

    def emit_signatures(batches: Batches) -> Batches:
        for _, signatures, _ in _iter_signature_blocks(scheme, batches):
            yield pa.record_batch({"signature": signatures.view(np.int64)})

    fraction = min(
        1,
        max(
            SAMPLED_DOCUMENTS / (texts.count() + 1), SAMPLED_PER_SHARD / ROWS_PER_SHARD
        ),
    )
    sample = texts.filter(deterministic_uniform("node") < fraction).mapInArrow(
        emit_signatures, "signature long"
    )
    counts = materialize(sample.groupBy("signature").count())
    n_sampled = counts.agg(F.sum("count")).first()[0] or 0
    shards = shard_count(texts.sparkSession, n_sampled / fraction)
    hot = counts.filter(F.col("count") > max(1, n_sampled / (2 * shards))).toArrow()[
        "signature"
    ]
    return shards, HashIndex(hot.to_numpy().view(np.uint64))


def _iter_signature_blocks(
    scheme: PartEnum, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for rows in slice_by_size(batch["text"], BLOCK_BYTES):
            signatures, doc_idx = scheme.signatures(*scheme.sets(batch["text"][rows]))
            yield batch["node"][rows].to_numpy(), signatures, doc_idx


def _emit_postings(
    scheme: PartEnum, shards: int, hot: HashIndex, batches: Batches
) -> Iterator[tuple]:
    """Route (signature, node) postings to shards by signature, salting hot signatures."""
    for nodes, signatures, doc_idx in _iter_signature_blocks(scheme, batches):
        salts = combine_hashes(
            nodes.view(np.uint64), np.arange(len(nodes), dtype=np.uint64)
        )
        targets = assign_shards(
            np.where(hot.find(signatures) < 0, signatures, salts[doc_idx]), shards
        )
        yield targets, signatures, nodes[doc_idx]


def _bucket_shared_signatures(
    hot: HashIndex, signatures: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    """Bucket documents by shared signature, merging buckets with identical document sets."""
    signatures, sig_idx, doc_counts = np.unique(
        signatures.view(np.uint64), return_inverse=True, return_counts=True
    )
    bands = signatures % BANDS
    buckets = bands.copy()
    np.add.at(buckets, sig_idx, mix64(nodes))
    is_hot = hot.find(signatures) >= 0
    buckets[is_hot], doc_counts[is_hot] = signatures[is_hot], np.iinfo(np.int64).max

    is_shared = doc_counts[sig_idx] > 1
    sig_idx = sig_idx[is_shared]
    nodes = nodes[is_shared]
    order = np.lexsort([buckets[sig_idx], nodes])
    offsets = run_offsets(nodes[order], buckets[sig_idx[order]])
    sig_idx = sig_idx[order[offsets[:-1]]]
    nodes = nodes[order[offsets[:-1]]]
    return pa.record_batch(
        {
            "node": nodes,
            "band": bands[sig_idx].astype(np.int32),
            "holders": doc_counts[sig_idx],
            "bucket": buckets[sig_idx].view(np.int64),
            "signatures": np.diff(offsets),
        }
    )


def _initial_pending_buckets(members: DataFrame) -> DataFrame:
    """Return :func:`_pending_buckets` with each document a singleton component and ``outsider``."""
    singletons = members.withColumns(
        {"root": F.col("node"), "checked_in": F.col("node")}
    )
    return _pending_buckets(singletons).withColumn("outsider", F.lit(True))


def _pending_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components and are not yet fully compared.

    ``pivot`` is the bucket's minimum ID. ``outsider`` flags members outside its largest component.
    """
    buckets = (
        members.groupBy("bucket", "root")
        .agg(
            F.count("*").alias("size"),
            F.min("checked_in").alias("first"),
            F.max("checked_in").alias("last"),
        )
        .groupBy("bucket")
        .agg(
            F.min("root").alias("pivot"),
            F.max(F.struct("size", "root")).alias("largest"),
            ((F.count("*") > 1) & (F.min("first") != F.max("last"))).alias("open"),
        )
        .filter("open")
        .select("bucket", "pivot", F.col("largest.root").alias("largest"))
    )
    # Materializing makes the buckets a plain join input, so Spark can split skewed partitions.
    return members.join(materialize(buckets), "bucket").select(
        "bucket",
        "node",
        "band",
        "pivot",
        (F.col("root") != F.col("largest")).alias("outsider"),
    )


def _assign_cells(members: DataFrame, limits: CellLimits) -> DataFrame:
    """Group documents by the minimum pivot of their buckets and split large groups into chunks."""
    node_groups = materialize(
        members.groupBy("node").agg(
            F.xxhash64(F.min("pivot"), F.bool_or("outsider")).alias("home"),
            F.pow(F.lit(2), F.max("band")).alias("shingles"),
        )
    )
    load_factor = F.greatest(
        F.count("*") / limits.documents, F.sum("shingles") / limits.shingles
    )
    large_groups = materialize(
        node_groups.groupBy("home")
        .agg(F.ceil(load_factor).alias("chunks"))
        .filter(F.col("chunks") > 1)
    )
    return (
        node_groups.join(large_groups, "home", "left")
        .fillna({"chunks": 1})
        .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks") + 1)
        .withColumn("cell", F.xxhash64("home", "chunk"))
    )


def _build_tree_tiles(cells: DataFrame) -> DataFrame:
    """Pair each group's chunks as a binary tree: tile ``i`` holds chunks ``i`` and ``i // 2``."""
    chunk = F.col("chunk")
    tiles = F.filter(
        F.array(chunk, 2 * chunk, 2 * chunk + 1), lambda i: i <= F.col("chunks")
    )
    return cells.select("node", "home", F.explode(tiles).alias("number")).select(
        "node", F.xxhash64("home", "number").alias("tile")
    )


def _build_bucket_tiles(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Build a tile per pair of cells sharing a bucket, if either has an ``outsider`` of it."""
    cells = cells.select("node", "cell")
    member_cells = members.join(cells, "node")
    bucket_cells = materialize(
        member_cells.groupBy("bucket", "cell").agg(F.bool_or("outsider").alias("out"))
    )
    outsider_cells = bucket_cells.filter("out").select(
        "bucket", F.col("cell").alias("other")
    )
    pairs = bucket_cells.join(outsider_cells, "bucket").select(
        F.least("cell", "other").alias("first"),
        F.greatest("cell", "other").alias("second"),
    )
    tiles = pairs.distinct().select(
        F.xxhash64("first", "second").alias("tile"),
        F.explode(F.array_distinct(F.array("first", "second"))).alias("cell"),
    )
    return cells.join(tiles, "cell")


def _group_by_tile(texts: DataFrame, tiles: DataFrame) -> GroupedData:
    """Group texts by tile, deduplicating map-side as ID-based cells cannot split duplicate rows."""
    return (
        lookup_join(texts, materialize(tiles), ["node"], "inner")
        .distinct()
        .groupBy("tile")
    )


def _find_links(texts: DataFrame, tiles: DataFrame, scheme: PartEnum) -> DataFrame:
    schema = "node long, root long"
    return _group_by_tile(texts, tiles).applyInArrow(
        lambda tile: _find_tile_components(scheme, tile), schema
    )


def _find_tile_components(scheme: PartEnum, tile: pa.Table) -> pa.Table:
    """Map each non-root document to the minimum ID of its connected component within the tile."""
    adjacency = _jaccard_matrix(scheme, tile) > 0
    nodes = roots = tile["node"].to_numpy()
    while (
        roots > (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
    ).any():
        roots = min_roots
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _find_tile_pairs(scheme: PartEnum, tile: pa.Table) -> pa.Table:
    jaccard = _cell_pair_similarities(scheme, tile)
    nodes = tile["node"].to_numpy()
    left, right = np.nonzero((jaccard > 0) & (nodes[:, None] < nodes))
    columns = [nodes[left], nodes[right], jaccard[left, right]]
    return pa.table(columns, ["left_id", "right_id", "jaccard"])


def _count_tile_links(scheme: PartEnum, tile: pa.Table) -> pa.Table:
    adjacency = _cell_pair_similarities(scheme, tile) > 0
    np.fill_diagonal(adjacency, False)
    return pa.table(
        {"node": tile["node"], "links": adjacency @ tile["copies"].to_numpy()}
    )


def _cell_pair_similarities(scheme: PartEnum, tile: pa.Table) -> np.ndarray:
    """Return :func:`_jaccard_matrix` masked to cross-cell pairs, unless the tile has one cell."""
    cells = tile["cell"].to_numpy()
    return _jaccard_matrix(scheme, tile) * (
        (cells[:, None] != cells) | (cells == cells[0]).all()
    )


def _jaccard_matrix(scheme: PartEnum, tile: pa.Table) -> np.ndarray:
    """Return Jaccard similarities between distinct documents of a tile, or 0 if below threshold."""
    features, sizes = scheme.sets(tile["text"].combine_chunks())
    intersection = _intersection_sizes(features, sizes)
    union = sizes[:, None] + sizes - intersection
    num, denom = scheme.ratio
    return np.where(
        denom * intersection >= num * union, intersection / np.maximum(union, 1), 0
    )


def _intersection_sizes(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the features shared by each pair of distinct sets using incidence matrix products."""
    order = np.argsort(features)
    doc_counts = np.diff(run_offsets(features[order]))
    rows = lengths_to_parent_indices(sizes)[
        order[np.repeat(doc_counts > 1, doc_counts)]
    ]
    columns = lengths_to_parent_indices(doc_counts[doc_counts > 1])
    n_columns = np.count_nonzero(doc_counts > 1)
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    width = max(1, min(MATRIX_CELLS // len(sizes), n_columns))
    for start in range(0, n_columns, width):
        entries = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _set_sizes(scheme: PartEnum, texts: pa.Array) -> pa.Array:
    return pa.array(scheme.sets(texts)[1])
