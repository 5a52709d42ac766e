"""Detect licences by comparing text with templates, using the Dice coefficient of word bigrams.

A notice is a small part of its document, so every window of the normalised text is a candidate.
Given a threshold ``t``, a window can match a template of ``n`` bigrams only if it shares at least
``n * t / (2 - t)`` of them and has at most ``n * (2 - t) / t`` in total. The overlap bound prunes
nearly all templates for a passage, and the length bound prunes the remaining windows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.llm.arrays import (
    HashIndex,
    combine_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from revload.llm.corpus import sanitize_text
from revload.llm.licence_templates import CATEGORIES, TEMPLATES, Template
from revload.llm.words import Alphabet, WordSpans, code_points
from revload.llm.workers import make_batch_udf

# Maps word variants to their canonical form.
WORD_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "owner": "holder",
}

_MATCHES_SCHEMA = "array<struct<licence: string, category: string, start: int, end: int, dice: double>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "category": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "dice": pa.float64(),
    }
)
_EPSILON = 1e-9


def scan(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Scan ``text`` and add ``matches``, their distinct ``licences`` and strictest ``category``.

    Texts are normalised to lower-case alphanumeric words. Each match has a ``licence``, its
    ``category``, ``start`` and exclusive ``end`` offsets in code points, and a ``dice`` score of at
    least ``threshold`` between the two bigram multisets. When matches overlap, the one with the
    highest count of shared minus differing bigrams is kept; ties go to the earlier window, then
    the earlier template.

    Null and empty texts get no matches and a null category, and long texts are not truncated. All
    rows, including duplicates, are preserved. Other columns pass through unless they share a name
    with one of the three output columns. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not templates:
        raise ValueError("a scan needs templates and a threshold above 0 and up to 1")
    match_udf = make_batch_udf(
        docs.sparkSession, _TemplateMatcher(templates, threshold), _MATCHES_SCHEMA
    )
    matches = match_udf(sanitize_text())
    matched_categories = F.array_intersect(F.lit(list(CATEGORIES)), matches.category)
    return docs.withColumns(
        {
            "licences": F.sort_array(F.array_distinct(matches.licence)),
            "category": F.try_element_at(matched_categories, F.lit(-1)),
            "matches": matches,
        }
    )


class _TemplateMatcher:
    """Matches texts using an inverted index from bigrams to the templates containing them."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        self._templates = templates
        self._threshold = threshold - _EPSILON
        texts = [template.text for template in templates]
        self._alphabet = Alphabet(
            [*texts, *WORD_VARIANTS, *WORD_VARIANTS.values()], stand_ins={}
        )
        spellings = [word for pair in WORD_VARIANTS.items() for word in pair]
        self._variants = self._words(pa.array(spellings))[0].hashes().reshape(-1, 2)

        words, _ = self._words(pa.array(texts))
        bigrams = self._bigrams(words)
        self._index = HashIndex(np.unique(bigrams[bigrams != 0]))
        bigram_ids = self._index.find(bigrams)
        self._bags = [
            np.sort(ids[ids >= 0]) for ids in np.split(bigram_ids, words.offsets[1:-1])
        ]
        sizes = np.array([len(bag) for bag in self._bags])
        self._fewest = sizes * self._threshold / (2 - self._threshold)
        self._longest_gap = 2 * sizes * (1 - self._threshold) / self._threshold

        postings = np.unique(
            [np.concatenate(self._bags), lengths_to_parent_indices(sizes)], axis=1
        )
        self._holders = postings[1]
        self._n_holders = np.bincount(postings[0], minlength=len(self._index))
        self._first_holder = lengths_to_offsets(self._n_holders)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._words(texts)
        bigram_ids = self._index.find(self._bigrams(words))
        positions = np.flatnonzero(bigram_ids >= 0)
        windows = [
            window
            for template_id, hits in self._candidates(
                positions, bigram_ids[positions], words.offsets
            )
            for window in self._windows(template_id, hits, bigram_ids[hits])
        ]
        matches = [[] for _ in range(len(texts))]
        covered = np.zeros(len(bigram_ids), bool)
        for _, first, last, template_id, dice in sorted(windows):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                text_idx = np.searchsorted(words.offsets, first, "right") - 1
                span = (
                    words.starts[first] - offsets[text_idx],
                    words.ends[last + 1] - offsets[text_idx],
                )
                matches[text_idx].append(
                    (*self._templates[template_id][:2], *span, dice)
                )
        return pa.array(
            [sorted(row, key=lambda m: m[2]) for row in matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _words(self, texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
        points, offsets = code_points(texts)
        return self._alphabet.words(points, offsets), offsets

    def _bigrams(self, words: WordSpans) -> np.ndarray:
        """Return the hash of the bigram starting at each word, or 0 for a text's last word."""
        hashes = words.hashes()
        for variant, canonical in self._variants:
            hashes[hashes == variant] = canonical
        bigrams = combine_hashes(hashes, np.roll(hashes, -1))
        bigrams[words.offsets[words.offsets > 0] - 1] = 0
        return bigrams

    def _candidates(
        self, positions: np.ndarray, bigram_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(template id, hit positions)`` for each run of hits meeting the overlap bound."""
        template_ids = self._holders[
            concat_ranges(self._first_holder[bigram_ids], self._n_holders[bigram_ids])
        ]
        order = np.argsort(template_ids, kind="stable")
        template_ids = template_ids[order]
        positions = np.repeat(positions, self._n_holders[bigram_ids])[order]
        text_ids = np.searchsorted(text_offsets, positions, "right")
        segment_ids = np.cumsum(
            np.diff(positions, prepend=0) > self._longest_gap[template_ids] + 1
        )
        bounds = run_offsets(template_ids, text_ids, segment_ids)
        for run in np.flatnonzero(
            np.diff(bounds) >= self._fewest[template_ids[bounds[:-1]]]
        ):
            yield int(template_ids[bounds[run]]), positions[
                bounds[run] : bounds[run + 1]
            ]

    def _windows(
        self, template_id: int, positions: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the best match starting at each hit, as (cost, first, last, template id, Dice)."""
        bag = self._bags[template_id]
        max_counts = np.searchsorted(bag, bigram_ids, "right") - np.searchsorted(
            bag, bigram_ids
        )
        # Clip counts: ignore a hit if the window has max_counts earlier hits of the same bigram.
        order = np.argsort(bigram_ids, kind="stable")
        lag_idx = np.argsort(order) - max_counts
        has_lag = (lag_idx >= 0) & (
            bigram_ids[order[np.maximum(lag_idx, 0)]] == bigram_ids
        )
        clipped_until = np.where(has_lag, order[np.maximum(lag_idx, 0)], -1)

        max_length = len(bag) * (2 - self._threshold) / self._threshold
        stops = np.searchsorted(positions, positions + max_length)
        for first in np.flatnonzero(
            stops - np.arange(len(positions)) >= self._fewest[template_id]
        ):
            overlap = np.cumsum(clipped_until[first : stops[first]] < first)
            total = positions[first : stops[first]] - positions[first] + 1 + len(bag)
            costs = np.where(
                2 * overlap >= self._threshold * total, total - 3 * overlap, np.inf
            )
            best = int(costs.argmin())
            if costs[best] < np.inf:
                dice = float(2 * overlap[best] / total[best])
                yield costs[best], positions[first], positions[
                    first + best
                ], template_id, dice
