"""First stage of SentencePiece normalization: a transducer applying rewrite rules such as NFKC.

A model serializes its rules as the size of a double-array trie over UTF-8 bytes, the trie itself,
and the null-terminated replacement strings. Each 32-bit trie unit packs its incoming byte label,
a flag marking the end of a rule, and the offset of its children.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from revload.llm.arrays import lengths_to_offsets, concat_ranges
from revload.llm.words import utf8_bytes

# Bit fields of a trie unit. Leaf units instead set the top bit and store a replacement offset.
_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_IS_FAR = 0x200
_OFFSET_SHIFT = 10
_POSITION_MASK = 0x7FFFFFFF

_COPY = -1


def longest_match_pattern(literals: Sequence[str]) -> str:
    """Build a regex that matches any of the literal strings, preferring the longest."""
    return "|".join(map(re.escape, sorted(literals, key=len, reverse=True)))


class CharacterMap:
    """Apply rewrite rules using leftmost-longest matching, leaving unmatched text unchanged.

    ``protected`` strings are also left unchanged and take precedence over any rule that starts
    at the same position.
    """

    def __init__(self, compiled: bytes, protected: Sequence[str] = ()):
        self._protected = protected and re.compile(
            f"(?=({longest_match_pattern(protected)}))".encode()
        )
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        offsets = units >> _OFFSET_SHIFT << np.where(units & _IS_FAR, 8, 0)
        self._units = units
        self._children = np.arange(len(units)) ^ offsets
        self._outputs = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._output_ends = np.flatnonzero(self._outputs == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalize an array of non-null texts. Matches never cross text boundaries."""
        data, offsets = utf8_bytes(texts)
        starts, ends, outputs = self._longest_rules(data, offsets)
        selected = _select_non_overlapping(starts, ends) & (outputs != _COPY)
        starts = starts[selected]
        ends = ends[selected]
        outputs = outputs[selected]

        source_offsets = np.arange(len(data))
        lengths = np.ones(len(data), np.int64)
        lengths[concat_ranges(starts, ends - starts)] = 0
        lengths[starts] = (
            self._output_ends[np.searchsorted(self._output_ends, outputs)] - outputs
        )
        source_offsets[starts] = len(data) + outputs
        normalized = np.concatenate([data, self._outputs])[
            concat_ranges(source_offsets, lengths)
        ]
        buffers = map(pa.py_buffer, (lengths_to_offsets(lengths)[offsets], normalized))
        return pa.LargeStringArray.from_buffers(len(texts), *buffers)

    def _longest_rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and replacement offset of the longest match at each match start."""
        ends, outputs = np.zeros((2, len(data)), np.int64)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        states, depth = np.zeros_like(starts), 0
        while len(starts):
            labels = data[starts + depth]
            states = self._children[states] ^ labels
            depth = depth + 1
            has_transition = self._units[states] & _LABEL == labels
            is_final = has_transition & (self._units[states] & _ENDS_RULE > 0)
            ends[starts[is_final]] = starts[is_final] + depth
            outputs[starts[is_final]] = (
                self._units[self._children[states[is_final]]] & _POSITION_MASK
            )
            is_active = has_transition & ~is_boundary[starts + depth]
            starts = starts[is_active]
            states = states[is_active]
        if self._protected:
            raw_bytes = data.tobytes()
            for text_bounds in pairwise(offsets.tolist()):
                for match in self._protected.finditer(raw_bytes, *text_bounds):
                    ends[match.start()], outputs[match.start()] = match.end(1), _COPY
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping spans. Input must be sorted by start."""
    selected, last_end = np.ones(len(starts), bool), 0
    for i in np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]).tolist():
        last_end = ends[i] if selected[i] else last_end
        selected[i + 1] = starts[i + 1] >= last_end
    return selected
