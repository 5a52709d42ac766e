"""Hashes, ragged lists and a hash table over whole NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of integers into 64 evenly spread bits."""
    bits = values.astype(np.uint64) + _GOLDEN_GAMMA
    bits ^= bits >> 30
    bits *= _MIX_MULTIPLIER_1
    bits ^= bits >> 27
    bits *= _MIX_MULTIPLIER_2
    bits ^= bits >> 31
    return bits


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return mix64(first * _GOLDEN_GAMMA + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each item of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and where the last one ends."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def list_array(offsets: np.ndarray, items: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty ``data[start:end]``, read eight bytes at a time."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    at_every_byte = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = starts * data.itemsize
    ends = ends * data.itemsize
    limbs = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(limbs)
    places = np.repeat(starts - 8 * offsets[:-1], limbs) + np.arange(
        0, 8 * offsets[-1], 8
    )
    left = np.repeat(ends, limbs) - places
    content = at_every_byte[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    return np.add.reduceat(combine_hashes(left.view(np.uint64), content), offsets[:-1])


class HashIndex:
    """Numbers distinct 64-bit keys in the order in which they are added, by linear probing."""

    def __init__(self, keys: np.ndarray | tuple = ()):
        self.keys = np.zeros(0, np.uint64)
        self._slots = np.full(16, -1, np.int32)
        self.add(np.asarray(keys, np.uint64))

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slots = self._home(keys)
        found = self._slots[slots]
        if not len(self):
            return found
        pending = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self._slots) - 1)
            found[pending] = here = self._slots[slots]
            other = (here >= 0) & (self.keys[here] != keys[pending])
            pending, slots = pending[other], slots[other]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add keys that are distinct and not present yet."""
        pending = np.arange(len(self), len(self) + len(keys))
        self.keys = np.concatenate([self.keys, keys])
        if 2 * len(self) > len(self._slots):
            self._slots = np.full(2 << len(self).bit_length(), -1, np.int32)
            pending = np.arange(len(self))
        slots = self._home(self.keys[pending])
        while len(pending):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = pending[free]
            lost = self._slots[slots] != pending
            pending = pending[lost]
            slots = (slots[lost] + 1) & (len(self._slots) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _GOLDEN_GAMMA) >> (65 - len(self._slots).bit_length())).view(
            np.int64
        )


class IntCache:
    """A cache of one integer per 64-bit key. It starts afresh once it holds over ``capacity``."""

    def __init__(self, capacity: float):
        self._capacity = capacity
        self.clear()

    def clear(self) -> None:
        self._index, self._values = HashIndex(), np.zeros(0, np.int32)

    def get(self, keys: np.ndarray, compute) -> np.ndarray:
        """The value of each key. ``compute`` gets one place in ``keys`` for each new key."""
        if len(self._index) > self._capacity:
            self.clear()
        found = self._index.find(keys)
        missed = np.flatnonzero(found < 0)
        if len(missed):
            new, first, inverse = np.unique(
                keys[missed], return_index=True, return_inverse=True
            )
            found[missed] = len(self._index) + inverse
            self._values = np.append(
                self._values, np.asarray(compute(missed[first]), np.int32)
            )
            self._index.add(new)
        return self._values[found]
