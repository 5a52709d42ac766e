"""Score a corpus with a probabilistic suffix tree trained on a subset of it.

Texts are materialized once as token blocks, which Spark then processes in five steps:

1. find candidate frequent contexts;
2. count the word classes that follow them;
3. route each token to the shard of its shortest rare context, where that context and all longer
   ones ending in it are counted and pruned, then prune the frequent contexts;
4. aggregate each word's training counts, overall and after every retained frequent context;
5. join all counts back to the blocks, and score each token in its longest-suffix state.

Only frequent contexts are broadcast, and :class:`TreeSettings` bounds their number. Rare contexts,
the vocabulary and next-word counts are not truncated, so they grow with the corpus and stay
sharded. Step 3 has no hot keys. In step 4 each block emits a key once, so the most frequent word
causes no more skew than any word present in every block. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.llm.arrays import (
    HashIndex,
    combine_hashes,
    list_array,
    mix64,
    lengths_to_offsets,
)
from revload.llm.corpus import sanitize_text
from revload.llm.shards import (
    Batches,
    group_by_target,
    partition_round_robin,
    pack,
    unpack_payloads,
    scatter,
    shard_count,
    assign_shards,
    unpack,
)
from revload.llm.suffix_tree import (
    NUM_CLASSES,
    ROOT,
    SuffixTree,
    TreeSettings,
    iter_contexts,
    compute_rare_states,
)
from revload.llm.words import split_on_whitespace
from revload.llm.workers import ship_package, slice_by_size
from revload.sources.scratch import materialize

BLOCK_BYTES = 4 * 2**20

# Tokens plus their contexts are larger than the text, so shuffle them in sequential waves.
WAVES = 4

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A key's low byte holds the word class, or 0xFF for a (context, word) key.
_LOW_BYTE_MASK = np.uint64(0xFF)
_END_TOKEN = np.uint64(0x100)

# Sentinel target for model-wide statistics from the shards. It never collides with a block ID.
_STATS_TARGET = -1


def score_documents(
    docs: DataFrame, training: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train on the (``doc_id``, ``text``) rows where ``training`` is true, then score all rows.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends an end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score`` for each row. The scores are the text's log10
    probability under an add-one smoothed unigram model and under the tree, respectively.

    A null or empty text is a single end token, and long texts are not truncated. Duplicate rows
    are all counted, IDs may be null, and other columns are ignored. With no training rows, all
    classes are equally likely. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    is_training = training.eqNullSafe(True)
    rows = docs.select(
        "doc_id", sanitize_text().alias("text"), is_training.alias("used")
    )
    blocks = materialize(
        rows.mapInArrow(_tokenize, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    sums = blocks.agg(F.count("*"), F.sum("n_tokens"), F.sum("n_training")).first()
    n_blocks, n_tokens, n_training = (total or 0 for total in sums)
    shards = shard_count(spark, n_tokens)
    frequent_tree, rare_counts = _build_tree(
        blocks, n_blocks, n_tokens, shards, settings
    )
    tree = spark.sparkContext.broadcast(frequent_tree)

    partial_counts = scatter(blocks, partial(_count_in_blocks, tree, shards), shards)
    totals = _materialize_and_free_shuffles(
        scatter(
            partition_round_robin(partial_counts, shards), _sum_shard_counts, n_blocks
        )
    )
    vocab_sizes = totals.filter(F.col("target") == _STATS_TARGET).mapInArrow(
        _unpack_reported_values, "value long"
    )
    n_words = vocab_sizes.agg(F.sum("value")).first()[0] or 0

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            tree.value, next(_read_blocks(block.to_batches())), block_counts
        )

    all_counts = totals.withColumn("rare", F.lit(False)).union(
        rare_counts.withColumn("rare", F.lit(True))
    )
    counts_by_block = all_counts.filter(F.col("target") != _STATS_TARGET).groupBy(
        "target"
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(score, _SCORE_SCHEMA)
    )
    normaliser = F.col("n_tokens") * F.log10(F.lit(n_training + n_words + 1))
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_training).cast("long").alias("train_tokens"),
        (F.col("log_counts") - normaliser).alias("base_score"),
        "score",
    )


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and the token count of each text."""
    words = split_on_whitespace(texts)
    second_bytes = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    classes = (
        mix64(words.data[words.starts].astype(np.uint16) << 8 | second_bytes)
        % NUM_CLASSES
    )
    keys = words.hashes() & ~_LOW_BYTE_MASK | classes
    return np.insert(keys, words.offsets[1:], _END_TOKEN), np.diff(words.offsets) + 1


def token_classes(tokens: np.ndarray) -> np.ndarray:
    return (tokens & _LOW_BYTE_MASK).view(np.int64)


_BLOCK_SCHEMA = (
    "doc_ids array<long>, texts binary, vocabulary binary, tokens binary,"
    " n_tokens long, n_training long"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


class _Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray
    training: np.ndarray


def _tokenize(batches: Batches) -> Batches:
    for batch in batches:
        for rows in slice_by_size(batch["text"], BLOCK_BYTES):
            tokens, lengths = token_keys(batch["text"][rows])
            is_training = batch["used"][rows].to_numpy(zero_copy_only=False)
            vocabulary, counts = np.unique(tokens, return_counts=True)
            # Assign small IDs to frequent words for better compression.
            vocabulary = vocabulary[np.argsort(-counts, kind="stable")]
            ids = batch["doc_id"][rows].cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_ids": list_array(np.array([0, len(ids)]), ids),
                    "texts": [pack(lengths, is_training)],
                    "vocabulary": [pack(vocabulary)],
                    "tokens": [pack(HashIndex(vocabulary).find(tokens))],
                    "n_tokens": [len(tokens)],
                    "n_training": [int(lengths[is_training].sum())],
                }
            )


def _read_blocks(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.to_struct_array():
            lengths, training_flags = unpack(row["texts"].as_py())
            vocabulary = unpack(row["vocabulary"].as_py())[0].view(np.uint64)
            tokens = vocabulary[unpack(row["tokens"].as_py())[0]]
            training = np.repeat(training_flags > 0, lengths)
            yield _Block(
                row["block"].as_py(), row["doc_ids"].values, lengths, tokens, training
            )


def _materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and free its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _build_tree(
    blocks: DataFrame, n_blocks: int, n_tokens: int, shards: int, settings: TreeSettings
) -> tuple[SuffixTree, DataFrame]:
    """Build the tree of frequent contexts and the per-block payloads of rare-state counts."""
    sc = blocks.sparkSession.sparkContext
    keys, parents = _candidate_contexts(blocks, n_tokens, settings)
    candidates = sc.broadcast(HashIndex(keys))
    counts = _class_counts(blocks, candidates, settings)
    frequent = sc.broadcast(
        (counts, counts.sum(axis=1), np.count_nonzero(counts, axis=1))
    )

    def process_wave(wave: int) -> DataFrame:
        contexts = scatter(
            blocks,
            partial(_emit_rare_contexts, candidates, settings, shards, wave),
            shards,
        )
        build_branches = partial(_build_rare_branches, frequent, settings)
        return _materialize_and_free_shuffles(
            scatter(partition_round_robin(contexts, shards), build_branches, n_blocks)
        )

    rare_counts = reduce(DataFrame.union, map(process_wave, range(WAVES)))
    parent_nodes = rare_counts.filter(F.col("target") == _STATS_TARGET).mapInArrow(
        _unpack_reported_values, "value long"
    )
    required_nodes = parent_nodes.distinct().toArrow()["value"].to_numpy()
    return SuffixTree(keys, parents, counts, settings, required_nodes), rare_counts


def _emit_rare_contexts(
    candidates: Broadcast,
    settings: TreeSettings,
    shards: int,
    wave: int,
    batches: Batches,
) -> Iterator[tuple]:
    """Emit one wave's tokens with their rare contexts and nearest frequent ancestor.

    A context's last word determines its wave, so a branch is never split across waves.
    """
    for block in _read_blocks(batches):
        positions = np.flatnonzero(
            assign_shards(np.roll(block.tokens, 1), WAVES) == wave
        )
        parents = np.full(len(positions), ROOT)
        branches = np.full(len(positions), ROOT, np.uint64)
        paths = []
        levels = iter_contexts(
            block.tokens, block.lengths, settings.max_depth, positions
        )
        for has_context, keys, _ in levels:
            nodes = candidates.value.find(keys)
            parents = np.where(has_context & (nodes > ROOT), nodes, parents)
            paths.append(np.where(has_context & (nodes < ROOT), keys, ROOT))
            branches = np.where(branches == ROOT, paths[-1], branches)
        # Sort rows by parent (parents are ordered by depth) for better compression.
        rare_idx = np.flatnonzero(branches != ROOT)
        rare_idx = np.sort(parents[rare_idx] << 32 | rare_idx) & 0xFFFFFFFF
        if len(positions := positions[rare_idx]):
            token_columns = (
                positions,
                block.training[positions],
                block.tokens[positions],
                parents[rare_idx],
            )
            targets = assign_shards(branches[rare_idx], shards)
            block_ids = np.full(len(rare_idx), block.number)
            yield targets, block_ids, *token_columns, *(
                keys[rare_idx] for keys in paths
            )


def _build_rare_branches(
    frequent: Broadcast, settings: TreeSettings, batches: Batches
) -> Iterator[tuple]:
    """Emit counts for tokens in rare states, and report those states' frequent ancestors."""
    counts, totals, n_distinct_classes = frequent.value
    for shard, columns in group_by_target(batches):
        block_ids, positions, training_flags, words, parents = columns[:5]
        words = words.view(np.uint64)
        paths = columns[5:].view(np.uint64)
        classes = token_classes(words)
        parent_probs = counts[parents, classes] / np.maximum(totals[parents], 1)
        rows, state_counts, branch_stats = compute_rare_states(
            paths,
            words,
            classes,
            training_flags > 0,
            parent_probs,
            n_distinct_classes[parents],
            settings,
        )
        if len(rows):
            yield block_ids[rows], positions[rows], state_counts, *branch_stats
            required_nodes = np.unique(parents[rows])
            # Relayed payloads are concatenated, so pad stats rows to the width of count rows.
            padding = np.zeros((len(branch_stats), len(required_nodes)), np.int64)
            yield np.full(len(required_nodes), _STATS_TARGET), np.full(
                len(required_nodes), shard
            ), required_nodes, *padding


def _class_counts(
    blocks: DataFrame, candidates: Broadcast, settings: TreeSettings
) -> np.ndarray:
    def count_classes(batches: Batches) -> Batches:
        counts = np.zeros(len(candidates.value) * NUM_CLASSES, np.int64)
        for block in _read_blocks(batches):
            classes = token_classes(block.tokens)
            np.add.at(counts, classes[block.training], 1)
            for has_context, keys, _ in iter_contexts(
                block.tokens, block.lengths, settings.max_depth
            ):
                nodes = candidates.value.find(keys)
                mask = has_context & block.training & (nodes > ROOT)
                np.add.at(
                    counts,
                    nodes[mask].astype(np.int64) * NUM_CLASSES + classes[mask],
                    1,
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = blocks.mapInArrow(count_classes, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(candidates.value), NUM_CLASSES), np.int64)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _candidate_contexts(
    blocks: DataFrame, n_tokens: int, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate context keys and parents, including the root and all frequent contexts.

    The candidate count is at most twice the bound on frequent contexts. Each block emits contexts
    whose local frequency is at least half of ``min_probability``. Omitted occurrences therefore
    also total less than that share of the corpus, so no frequent context is missed.
    """
    local_threshold = settings.min_probability / 2

    def emit_local_candidates(batches: Batches) -> Batches:
        for block in _read_blocks(batches):
            levels = iter_contexts(block.tokens, block.lengths, settings.max_depth)
            for depth, (has_context, keys, parents) in enumerate(levels, 1):
                unique_keys, counts = np.unique(keys[has_context], return_counts=True)
                is_frequent = counts >= local_threshold * len(block.tokens)
                parent_keys = np.zeros(is_frequent.sum() + 1, np.uint64)
                parent_keys[HashIndex(unique_keys[is_frequent]).find(keys)] = parents
                yield pa.record_batch(
                    {
                        "depth": np.full(is_frequent.sum(), depth),
                        "key": unique_keys[is_frequent].view(np.int64),
                        "parent": parent_keys[:-1].view(np.int64),
                        "count": counts[is_frequent],
                    }
                )

    min_support = max(
        local_threshold * n_tokens, settings.min_count - local_threshold * n_tokens
    )
    candidates = (
        blocks.mapInArrow(
            emit_local_candidates, "depth long, key long, parent long, count long"
        )
        .groupBy("depth", "key", "parent")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_support)
        .toArrow()
        .sort_by("depth")
    )
    keys, parents = (
        np.append(ROOT, candidates[name].to_numpy()) for name in ("key", "parent")
    )
    return keys.view(np.uint64), parents.view(np.uint64)


def _token_node_events(
    tree: SuffixTree, block: _Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (position, node, count key) per token at the root, then at each matching context."""
    all_positions = np.arange(len(block.tokens))
    events = [
        (all_positions, np.full(len(all_positions), ROOT, np.int32), block.tokens)
    ]
    for positions, nodes in tree.walk(block.tokens, block.lengths):
        keys = (
            combine_hashes(tree.nodes.keys[nodes], block.tokens[positions])
            | _LOW_BYTE_MASK
        )
        events.append((positions, nodes, keys))
    positions, nodes, keys = map(np.concatenate, zip(*events))
    return positions, nodes, keys


def _count_in_blocks(tree: Broadcast, shards: int, batches: Batches) -> Iterator[tuple]:
    """Emit every key a block needs with its count in the block's training rows, even if zero."""
    for block in _read_blocks(batches):
        positions, _, keys = _token_node_events(tree.value, block)
        keys, key_idx = np.unique(keys, return_inverse=True)
        counts = np.bincount(key_idx[block.training[positions]], minlength=len(keys))
        yield assign_shards(keys, shards), keys, counts, np.full(
            len(keys), block.number
        )


def _sum_shard_counts(batches: Batches) -> Iterator[tuple]:
    """Sum counts by key within each shard and send each block its totals in key order."""
    for shard, (keys, counts, block_ids) in group_by_target(batches):
        keys, key_idx = np.unique(keys.view(np.uint64), return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, key_idx, counts)
        yield block_ids, np.full(len(block_ids), shard), totals[key_idx]
        vocab_size = np.count_nonzero(totals[token_classes(keys) < NUM_CLASSES])
        yield np.array([[_STATS_TARGET], [shard], [vocab_size]])


def _unpack_reported_values(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch({"value": unpack_payloads(batch)[1]})


def _score_block(tree: SuffixTree, block: _Block, block_counts: pa.Table) -> pa.Table:
    positions, nodes, keys = _token_node_events(tree, block)
    is_rare = block_counts["rare"].to_numpy()
    shards, totals = unpack_payloads(block_counts.filter(~is_rare))
    counts = totals[np.argsort(shards, kind="stable")][
        np.unique(keys, return_inverse=True)[1]
    ]
    deepest_idx = np.zeros(len(block.tokens), np.int64)
    np.maximum.at(deepest_idx, positions, np.arange(len(positions)))
    unigram_counts = counts[: len(block.tokens)]
    states = nodes[deepest_idx]
    classes = token_classes(block.tokens)
    probs = tree.probabilities(states, classes, unigram_counts, counts[deepest_idx])
    if is_rare.any():
        rare_columns = unpack_payloads(block_counts.filter(is_rare))
        rare_idx = rare_columns[0]
        state_counts = rare_columns[1]
        branch_stats = rare_columns[2:]
        probs[rare_idx] = tree.probabilities(
            states[rare_idx],
            classes[rare_idx],
            unigram_counts[rare_idx],
            state_counts,
            branch_stats,
        )
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.training[doc_starts],
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(np.minimum(unigram_counts, 1), doc_starts),
            "log_counts": np.add.reduceat(np.log10(unigram_counts + 1), doc_starts),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }
    )
