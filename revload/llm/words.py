"""Vectorized word tokenization that avoids allocating a Python object per word."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revload.llm.arrays import hash_spans, lengths_to_offsets


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins with word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null texts and each text's offset into them."""
    joined = str(utf8_bytes(texts)[0].data, "utf-8")
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        lengths
    )


def decode_code_points(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split the texts into byte spans on ASCII whitespace."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    return _mask_to_word_spans(data, (data != 32) & ((data < 9) | (data > 13)), offsets)


class Alphabet:
    """A case-insensitive mapping from a vocabulary's characters to compact integer symbols.

    Words are runs of Unicode letters, marks, digits and ``stand_ins``, which are treated as the
    characters they map to. ``joiners`` are part of a word only between two such characters. All
    out-of-vocabulary word characters share one symbol.
    """

    SEPARATOR, OTHER = 0, 1

    def __init__(self, vocab: list[str], stand_ins: dict[str, str], joiners: str = ""):
        letters = {stand_ins.get(char, char) for word in vocab for char in word.lower()}
        symbols = {char: i for i, char in enumerate(sorted(letters), self.OTHER + 1)}
        symbols |= {
            char: symbols.get(target, self.OTHER) for char, target in stand_ins.items()
        }
        self.size = len(letters) + 2
        self._joiners = [ord(char) for char in joiners]
        self._table = _word_character_mask().astype(np.min_scalar_type(self.size))
        self._table[[ord(char) for char in [*stand_ins, *joiners]]] = self.OTHER
        for char, symbol in symbols.items():
            for variant in (char, char.upper()):
                if (
                    len(variant) == 1
                    and variant.lower() == char
                    and self._table[ord(variant)]
                ):
                    self._table[ord(variant)] = symbol

    def spell(self, word: str) -> list[int]:
        return self._table[[ord(char) for char in word.lower()]].tolist()

    def words(self, points: np.ndarray, offsets: np.ndarray) -> WordSpans:
        """Tokenize the output of :func:`code_points` into words encoded as symbols."""
        symbols = self._table[points]
        in_word = symbols != self.SEPARATOR
        if self._joiners:
            joiner_idx = np.concatenate(
                [np.flatnonzero(points == point) for point in self._joiners]
            )
            in_word[joiner_idx] = False
            joiner_idx = joiner_idx[
                ~np.isin(joiner_idx, offsets) & ~np.isin(joiner_idx + 1, offsets)
            ]
            in_word[joiner_idx] = in_word[joiner_idx - 1] & in_word[joiner_idx + 1]
        return _mask_to_word_spans(symbols, in_word, offsets)


@cache
def _word_character_mask() -> np.ndarray:
    categories = (
        unicodedata.category(chr(point))[0] for point in range(sys.maxunicode + 1)
    )
    return np.fromiter((category in "LMN" for category in categories), bool)


def _mask_to_word_spans(
    data: np.ndarray, in_word: np.ndarray, offsets: np.ndarray
) -> WordSpans:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))
