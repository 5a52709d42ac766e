"""A word-level probabilistic suffix tree with smoothed next-word probabilities.

See Ron, Singer and Tishby, "The Power of Amnesia" (1996). A node is a context, the last few words;
its parent is that context without the oldest word. The next word is predicted in two steps:

    P(word | state) = P(class | state) * P(word | class, state)

A word's class is a hash of its first two bytes. Classes keep the divergence test valid, since
per-word counts would mostly be 0 or 1, and let rare words benefit from their context too.

The tree is stored in two tiers. :class:`SuffixTree` holds the top tier of frequent contexts. Below
it are subtrees of rare contexts, each built by :func:`compute_rare_states` from only its own tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from revload.llm.arrays import HashIndex, combine_hashes, concat_ranges

NUM_CLASSES = 128
ROOT = 0


@dataclass(frozen=True)
class TreeSettings:
    """Pruning and smoothing parameters for the suffix tree.

    A context has at most ``max_depth`` words, counting the start of a text as one, and must precede
    at least ``min_count`` training tokens. It is retained if its prediction diverges from its
    parent's by ``min_divergence`` nats and by ``significance`` standard deviations more than
    expected by chance, or if it is a suffix of a longer retained context.

    Contexts that precede at least a ``min_probability`` fraction of all tokens are broadcast, and
    the rest are sharded. This cutoff shifts work between the two tiers without affecting scores.

    ``class_prior`` pseudocounts from the parent's class distribution are added to a state's counts.
    For a class with ``n`` words in that state, ``word_prior * sqrt(n + 1)`` pseudocounts from the
    root's word distribution are added.
    """

    max_depth: int = 3
    min_probability: float = 4e-5
    min_count: int = 8
    min_divergence: float = 0.02
    significance: float = 3.0
    class_prior: float = 32.0
    word_prior: float = 20.0


def iter_contexts(
    tokens: np.ndarray,
    lengths: np.ndarray,
    max_depth: int,
    indices: np.ndarray | slice = slice(None),
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (mask, context hashes, parent hashes) for each depth from 1 to ``max_depth``.

    The mask marks the tokens that have a context of that depth. ``tokens`` concatenates several
    texts, each terminated by the end token, which doubles as the start token of the next text.
    Only the tokens at ``indices`` are processed.
    """
    position = concat_ranges(0, lengths)[indices]
    keys = np.full(len(position), ROOT, np.uint64)
    for depth in range(1, max_depth + 1):
        parent_keys = keys
        keys = combine_hashes(keys, np.roll(tokens, depth)[indices])
        yield position >= depth - 1, keys, parent_keys


class SuffixTree:
    """Pruned tree of frequent contexts, built from each candidate's next-word class counts.

    The candidate ``keys`` must start with the root and list every parent before its children.
    ``required_nodes`` holds the indices of candidates with a retained rare descendant.
    """

    def __init__(
        self,
        keys: np.ndarray,
        parent_keys: np.ndarray,
        counts: np.ndarray,
        settings: TreeSettings,
        required_nodes: np.ndarray | tuple = (),
    ):
        retained = _retained_mask(
            counts, HashIndex(keys).find(parent_keys), required_nodes, settings
        )
        self.settings = settings
        self.nodes = HashIndex(keys[retained])
        self._counts = counts[retained].astype(np.float64)
        self._shares = np.empty_like(self._counts)
        self._shares[ROOT] = (self._counts[ROOT] + 1) / (self._counts[ROOT] + 1).sum()
        for node, parent in enumerate(self.nodes.find(parent_keys[retained])[1:], 1):
            smoothed = self._counts[node] + settings.class_prior * self._shares[parent]
            self._shares[node] = smoothed / smoothed.sum()

    def walk(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (token indices, nodes) for the contexts found in the tree, shortest first."""
        for has_context, keys, _ in iter_contexts(
            tokens, lengths, self.settings.max_depth
        ):
            nodes = self.nodes.find(keys)
            indices = np.flatnonzero(has_context & (nodes > ROOT))
            yield indices, nodes[indices]

    def probabilities(
        self,
        states: np.ndarray,
        classes: np.ndarray,
        global_word_counts: np.ndarray,
        state_word_counts: np.ndarray,
        rare_counts: np.ndarray | tuple = (),
    ) -> np.ndarray:
        """Compute P(word | state) from each word's global and per-state training counts.

        For each state, probabilities sum to 1 over the known words plus one unknown word per class.
        ``rare_counts``, from :func:`compute_rare_states`, extends ``states`` to rare descendants.
        """
        root_probs = np.maximum(global_word_counts, 1) / (
            self._counts[ROOT, classes] + 1
        )
        class_counts = self._counts[states, classes]
        class_probs = self._shares[states, classes]
        is_root = states == ROOT
        class_prior = self.settings.class_prior
        for totals, rare_class_counts in zip(rare_counts[::2], rare_counts[1::2]):
            rows = np.flatnonzero(totals)
            class_probs[rows] = (
                rare_class_counts[rows] + class_prior * class_probs[rows]
            ) / (totals[rows] + class_prior)
            class_counts[rows], is_root[rows] = rare_class_counts[rows], False
        word_prior = self.settings.word_prior * np.sqrt(class_counts + 1)
        return class_probs * np.where(
            is_root,
            root_probs,
            (state_word_counts + word_prior * root_probs) / (class_counts + word_prior),
        )


def compute_rare_states(
    paths: np.ndarray,
    words: np.ndarray,
    classes: np.ndarray,
    is_training: np.ndarray,
    parent_probs: np.ndarray,
    n_parent_classes: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build and prune subtrees of rare contexts, given every token that follows one of them.

    ``paths`` holds each token's rare context at each depth, or ``ROOT`` if it has none. The
    ``parent_probs`` (probability of the token's class) and ``n_parent_classes`` (number of distinct
    classes) refer to the frequent context that the token's subtree is attached to.

    Returns the indices of tokens in a rare state; the count of each such token's word in that
    state; and two rows per depth with the context's total count and its count for the token's
    class, both 0 unless the context is rare and retained.
    """
    parent_probs = parent_probs.copy()
    n_parent_classes = n_parent_classes.copy()
    is_active, levels = np.ones(len(words), bool), []
    for keys in paths:
        rows = np.flatnonzero(is_active & (keys != ROOT))
        nodes = _dictionary_encode(keys[rows])
        totals = _group_sums(nodes, is_training[rows])
        is_active[rows] = has_min_count = totals >= max(settings.min_count, 1)
        rows = rows[has_min_count]
        nodes = nodes[has_min_count]
        totals = totals[has_min_count]
        train_mask = is_training[rows]
        class_counts = _group_sums(
            _dictionary_encode(nodes * NUM_CLASSES + classes[rows]), train_mask
        )
        class_probs = class_counts / totals
        ratios = np.divide(
            class_probs, parent_probs[rows], out=np.ones(len(rows)), where=train_mask
        )
        divergence = _group_sums(nodes, np.log(ratios)) / totals
        is_significant = _diverges(totals, divergence, n_parent_classes[rows], settings)
        levels.append((rows, nodes, totals, class_counts, is_significant))
        parent_probs[rows] = class_probs
        n_parent_classes[rows] = np.rint(
            _group_sums(nodes, train_mask / np.maximum(class_counts, 1))
        )

    is_assigned = np.zeros(len(words), bool)
    state_word_counts = np.zeros(len(words), np.int64)
    rare_counts = np.zeros((2 * len(paths), len(words)), np.int64)
    for depth, (rows, nodes, totals, class_counts, is_significant) in reversed(
        list(enumerate(levels))
    ):
        retained = _group_sums(nodes, is_significant | is_assigned[rows]) > 0
        rows = rows[retained]
        rare_counts[2 * depth, rows], rare_counts[2 * depth + 1, rows] = (
            totals[retained],
            class_counts[retained],
        )
        word_counts = _group_sums(
            _dictionary_encode(combine_hashes(paths[depth][rows], words[rows])),
            is_training[rows],
        )
        state_word_counts[rows] = np.where(
            is_assigned[rows], state_word_counts[rows], word_counts
        )
        is_assigned[rows] = True
    return (
        np.flatnonzero(is_assigned),
        state_word_counts[is_assigned],
        rare_counts[:, is_assigned],
    )


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _group_sums(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of the values in its group."""
    return np.bincount(groups, values)[groups]


def _diverges(
    totals: np.ndarray,
    divergence: np.ndarray,
    n_parent_classes: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Apply a G-test to each context's Kullback-Leibler divergence from its parent."""
    dof = np.maximum(n_parent_classes - 1, 1)
    return (
        (totals >= settings.min_count)
        & (divergence >= settings.min_divergence)
        & (2 * totals * divergence > dof + settings.significance * np.sqrt(2 * dof))
    )


def _retained_mask(
    counts: np.ndarray,
    parents: np.ndarray,
    required_nodes: np.ndarray | tuple,
    settings: TreeSettings,
) -> np.ndarray:
    totals = counts.sum(axis=1)
    nodes, classes = np.nonzero(counts)
    class_probs = counts[nodes, classes] / totals[nodes]
    parent_probs = counts[parents[nodes], classes] / totals[parents[nodes]]
    divergence = np.bincount(
        nodes, class_probs * np.log(class_probs / parent_probs), len(counts)
    )
    retained = _diverges(
        totals, divergence, np.count_nonzero(counts, axis=1)[parents], settings
    )
    retained[[ROOT, *required_nodes]] = True
    for _ in range(settings.max_depth):
        retained[parents[retained]] = True
    return retained
