"""Detect obfuscations that change many of a word's characters but leave it readable.

Repeated letters (``looooser``), spaced letters (``l.o.s.e.r``) and invisible characters would cost
one edit per extra character, pushing a word beyond any useful edit distance. The extra characters
are marked as padding instead, which the automaton can skip at no cost.
"""

import numpy as np

from revload.llm.arrays import concat_ranges, run_offsets
from revload.llm.words import Alphabet, WordSpans

INVISIBLE_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)

# Double letters are normal spelling, and a run of more than 50 is a separator line, not a word.
REPEAT_LENGTH_RANGE = (3, 50)
MIN_SPACED_LETTERS = 4


def deobfuscate(
    words: WordSpans, code_points: np.ndarray
) -> tuple[WordSpans, np.ndarray]:
    """Return the word spans, extended to cover spaced-out words, and a padding character mask.

    Spans are extended from both the first and the second spaced letter, since the first may be a
    separate word, as in ``a l o s e r``.
    """
    is_padding = np.zeros(len(code_points), bool)
    for char in INVISIBLE_CHARS:
        is_padding |= code_points == ord(char)
    is_padding[_find_repeated_letters(words)] = True
    run_starts, gap_counts = _find_spaced_letters(words)
    is_padding[words.ends[concat_ranges(run_starts, gap_counts)]] = True
    ends = words.ends.copy()
    ends[run_starts] = ends[run_starts + 1] = words.ends[run_starts + gap_counts]
    return words._replace(ends=ends), is_padding


def _find_repeated_letters(words: WordSpans) -> np.ndarray:
    """Return the positions of all but the first letter in each run of a repeated letter."""
    is_repeat = np.zeros(len(words.data), bool)
    is_repeat[1:] = (words.data[1:] == words.data[:-1]) & (
        words.data[1:] > Alphabet.OTHER
    )
    is_repeat[words.starts] = False
    starts, counts = _find_true_runs(is_repeat)
    min_length, max_length = REPEAT_LENGTH_RANGE
    in_range = (min_length <= counts + 1) & (counts + 1 <= max_length)
    return concat_ranges(starts[in_range], counts[in_range])


def _find_spaced_letters(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and gap count per run of one-letter words one character apart."""
    continues_run = np.zeros(len(words.starts) + 1, bool)
    continues_run[1:-1] = (np.diff(words.starts) == 2) & (np.diff(words.ends) == 2)
    continues_run[words.offsets] = False
    run_starts, gap_counts = _find_true_runs(continues_run[1:])
    is_word = gap_counts + 1 >= MIN_SPACED_LETTERS
    return run_starts[is_word], gap_counts[is_word]


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positions = np.flatnonzero(mask)
    offsets = run_offsets(positions - np.arange(len(positions)))
    return positions[offsets[:-1]], np.diff(offsets)
