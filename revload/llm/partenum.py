"""PartEnum signature generation for sets of word shingles.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Sets of similar
size that meet a Jaccard threshold differ in at most ``k`` features. The feature domain is hashed
into partitions, and each partition into ``parts`` parts. Every combination of ``parts - skipped``
parts yields a signature: the hash of the set's features in those parts. Two sets share a signature
in every partition where they differ in at most ``skipped`` features.

Three optimisations reduce false positives without introducing false negatives:

- Empty signatures are omitted, since all sparse sets would share them.
- Only the shortest prefix of partitions that guarantees a match despite ``k`` differences is used.
  If no prefix is long enough, as for a few tiny sets, each feature is also emitted as a signature.
- The prefix is extended so that similar sets share ``spare + 1`` signatures. Each set can then
  drop its ``spare`` most frequent signatures, which come from boilerplate.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from revload.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from revload.llm.words import split_on_whitespace

BANDS = 32


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of ``shingle_words``-word shingles at a Jaccard ``threshold``.

    Band ``b`` covers set sizes in ``(2**(b - 1), 2**b]``, and a pair is matched in the band of
    its smaller set. A band's ``spare`` is ``spare_share`` times its largest ``k``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    parts: int = 3
    skipped: int = 1
    spare_share: float = 0.25

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 <= self.skipped < self.parts
            and self.shingle_words
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 <= skipped < parts and a shingle length"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def spares(self) -> np.ndarray:
        """Number of redundant signatures (beyond the first) that similar sets share, per band."""
        num, denom = self.ratio
        max_sizes = 2 ** np.arange(BANDS)
        min_overlap = -(-(max_sizes // 2 + 1) * num // denom)
        extra = np.ceil(
            self.spare_share * self._differences(max_sizes, max_sizes)
        ).astype(np.int64)
        return np.minimum(extra, min_overlap - 1)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingle hashes, and the count per text."""
        words = split_on_whitespace(texts)
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that one with too few words still yields a single shingle.
        padded = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], self.shingle_words), 0
        )
        window_hashes = padded
        for shift in range(1, self.shingle_words):
            window_hashes = combine_hashes(window_hashes[:-1], padded[shift:])
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = words.offsets[:-1] + self.shingle_words * np.arange(len(texts))
        shingles = window_hashes[concat_ranges(starts, counts)]
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])

    def signatures(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures and their set indices. ``signature % BANDS`` gives the band."""
        num, denom = self.ratio
        bands = _band(sizes)
        min_bands = _band(-(-sizes * num // denom))
        chunks = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for band_offset in range(BANDS):
            in_band = (sizes > 0) & (bands - band_offset >= min_bands)
            if not in_band.any():
                break
            selected = features[np.repeat(in_band, sizes)]
            signatures, set_ids = self._sign(
                selected, sizes[in_band], bands[in_band] - band_offset
            )
            chunks.append((signatures, np.flatnonzero(in_band)[set_ids]))
        signatures, set_ids = map(np.concatenate, zip(*chunks))
        return signatures, set_ids

    def _differences(self, sizes: np.ndarray, max_sizes: np.ndarray) -> np.ndarray:
        """Return each set's maximum Hamming distance to a similar set matched in the band."""
        num, denom = self.ratio
        dist_to_larger = sizes * (denom - num) // num
        dist_to_smaller = (sizes + max_sizes) * (denom - num) // (denom + num)
        return np.where(sizes <= max_sizes, dist_to_larger, dist_to_smaller)

    def _sign(
        self, features: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_sizes = 2**bands
        min_shared = self.spares[bands] + 1
        required = self._differences(sizes, max_sizes) + min_shared
        # Allocate 1/7 more partitions than the largest set needs, to compensate for sparse ones.
        n_partitions = (self._differences(max_sizes, max_sizes) + min_shared) * 8 // (
            7 * (self.skipped + 1)
        ) + 2
        offsets = lengths_to_offsets(n_partitions)
        set_ids = lengths_to_parent_indices(n_partitions)

        part_ids = (features >> 34).view(np.int64) * np.repeat(
            n_partitions * self.parts, sizes
        ) >> 30
        digests = np.zeros(offsets[-1] * self.parts, np.uint64)
        np.add.at(
            digests, np.repeat(offsets[:-1] * self.parts, sizes) + part_ids, features
        )
        digests = digests.reshape(-1, self.parts).T

        # A partition's weight is its number of non-empty parts, capped at skipped + 1. With d
        # differing features in the partition, at least weight - d of its signatures still match.
        cum_weights = lengths_to_offsets(
            np.minimum(np.count_nonzero(digests, axis=0), self.skipped + 1)
        )
        in_prefix = cum_weights[:-1] < (cum_weights[offsets[:-1]] + required)[set_ids]
        digests = digests[:, in_prefix]
        set_ids = set_ids[in_prefix]
        needs_fallback = np.diff(cum_weights[offsets]) < required
        chunks = [
            (
                mix64(features[np.repeat(needs_fallback, sizes)]),
                lengths_to_parent_indices(sizes * needs_fallback),
            )
        ]
        for subset_id, subset in enumerate(
            combinations(digests, self.parts - self.skipped), 1
        ):
            sums = np.add.reduce(subset)
            chunks.append(
                (
                    combine_hashes(sums[sums != 0], np.uint64(subset_id)),
                    set_ids[sums != 0],
                )
            )
        hashes, set_ids = map(np.concatenate, zip(*chunks))
        return hashes // BANDS * BANDS + bands[set_ids].astype(np.uint64), set_ids


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(2 ** np.arange(BANDS), sizes)
