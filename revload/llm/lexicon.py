"""Match texts against a lexicon of abusive terms and score the context of each hit."""

import re
from bisect import bisect
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from revload.llm.disguises import INVISIBLE_CHARS, deobfuscate
from revload.llm.levenshtein import LexiconAutomaton, Pattern
from revload.llm.words import Alphabet, decode_code_points, code_points

# Common English insults. Terms in other languages and corpus-specific slang are learnt from data.
INSULTS = """
    asshole bastard bitch clown coward cretin dimwit disgusting dumbass fucker halfwit idiot
    idiotic imbecile jackass jerk loser lowlife moron moronic nitwit pathetic scum scumbag shithead
    slut stupid trash vermin whore worthless
""".split()

# Allowlist of common words that fuzzy-match those insults. Corpus-specific entries are learnt.
HARMLESS_WORDS = """
    aitch apathetic bathetic blown boron boronic brash chore closer crash ditch flown hitch howard
    itch laser loner looser loses lover lower mirthless pitch poser pucker rash shore sucker
    toothless toward tucker witch
""".split()

# Leetspeak characters substituted for letters to evade filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Cyrillic, then Greek homoglyphs, mapped to the Latin letters they resemble.
LEET_SUBSTITUTIONS |= {
    "а": "a",
    "с": "c",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "ѕ": "s",
    "у": "y",
}
LEET_SUBSTITUTIONS |= {"α": "a", "ι": "i", "ο": "o", "υ": "u"}
JOINERS = "@*" + INVISIBLE_CHARS
_WORD_PART = r"[\p{L}\p{M}\p{N}$]++"
WORD_PATTERN = f"{_WORD_PART}(?:[{JOINERS}]{_WORD_PART})*+"

# Context words that mark a hit as addressed to the reader, as reported speech, or as negated.
SECOND_PERSON_WORDS = {
    "you",
    "your",
    "yourself",
    "u",
    "ur",
    "dich",
    "dein",
    "bist",
    "toi",
    "vous",
    "eres",
}
REPORTED_SPEECH_WORDS = {
    "called",
    "said",
    "says",
    "wrote",
    "quoted",
    "word",
    "term",
    "insult",
    "slur",
}
NEGATION_WORDS = {"not", "never", "isn", "aren", "wasn"}

# Score multipliers for each context. A hit with no context cues scores 1.
QUOTED, MENTIONED, ADDRESSED = 0.1, 0.4, 1.5

HITS_SCHEMA = (
    "struct<n_words: long, hits: array<struct<start: int, end: int, term: string, edits: int,"
    " weight: double, quoted: boolean, context: double>>>"
)
_HIT_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "term": pa.string(),
        "edits": pa.int32(),
        "weight": pa.float64(),
        "quoted": pa.bool_(),
        "context": pa.float64(),
    }
)
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|„[^„“\n]*“|“[^“”\n]*”|«[^«»\n]*»|‘[^‘’\n]*’|(?<!\w)\'[^\'\n]*\'(?!\w)|^>.*',
    re.MULTILINE,
)


class Term(NamedTuple):
    """A lexicon entry, with weights from 0 to 1 for exact and fuzzy matches.

    A fuzzy match with a different first letter is more likely to be a false positive, so its
    weight is scaled by ``first_letter_share``.
    """

    spelling: str
    weight: float = 1.0
    misspelt_weight: float = 0.8
    is_stem: bool = False
    first_letter_share: float = 0.6

    @property
    def pattern(self) -> Pattern:
        """The match pattern: one edit is allowed from five characters, and two from nine."""
        return Pattern(
            self.spelling, min((len(self.spelling) - 1) // 4, 2), self.is_stem
        )


@dataclass(frozen=True)
class Lexicon:
    """Terms, a ``harmless`` allowlist for fuzzy matches, and a context window size in words."""

    terms: tuple[Term, ...] = tuple(map(Term, INSULTS))
    harmless: frozenset[str] = frozenset(HARMLESS_WORDS)
    window: int = 4

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return the word count and hits for each non-null text, as ``HITS_SCHEMA``."""
        points, offsets = code_points(texts)
        words, padding = deobfuscate(self._alphabet.words(points, offsets), points)
        matches = self._automaton.search(words, padding)
        text_indices = (
            np.searchsorted(words.offsets, [idx for idx, _ in matches], "right") - 1
        )
        joined = decode_code_points(points)
        hits = [[] for _ in range(len(texts))]
        quote_bounds = {}

        def get_tokens(start_idx: int, end_idx: int) -> list[str]:
            bounds = zip(
                words.starts[start_idx:end_idx].tolist(),
                words.ends[start_idx:end_idx].tolist(),
            )
            return [joined[start:end].lower() for start, end in bounds]

        for (word_idx, distances), text_idx in zip(matches, text_indices.tolist()):
            if (
                min(distances.values())
                and get_tokens(word_idx, word_idx + 1)[0] in self.harmless
            ):
                continue
            if text_idx not in quote_bounds:
                quote_bounds[text_idx] = _find_quote_boundaries(
                    joined[offsets[text_idx] : offsets[text_idx + 1]]
                )
            start, end = (
                int(bound[word_idx] - offsets[text_idx])
                for bound in (words.starts, words.ends)
            )
            quoted = bisect(quote_bounds[text_idx], start) % 2 == 1
            before = get_tokens(
                max(word_idx - self.window, words.offsets[text_idx]), word_idx
            )
            next_idx = np.searchsorted(words.starts, words.ends[word_idx])
            after = get_tokens(
                next_idx, min(next_idx + self.window, words.offsets[text_idx + 1])
            )
            context = _context_score(quoted, before, after)
            best_match = self._best(joined[words.starts[word_idx]], distances)
            hit = (start, end, *best_match, quoted, context)
            if hits[text_idx] and hits[text_idx][-1][1] == end:
                # Spaced-out letters are scanned twice; prefer fewer edits, then higher weight.
                hit = min(hits[text_idx].pop(), hit, key=lambda h: (h[3], -h[4]))
            hits[text_idx].append(hit)
        columns = [np.diff(words.offsets), pa.array(hits, pa.list_(_HIT_ARROW_TYPE))]
        return pa.StructArray.from_arrays(columns, ["n_words", "hits"])

    def begin_alike(self, word: str, spelling: str) -> bool:
        """Return whether the first letters match after normalising case and look-alikes."""
        return self._alphabet.spell(word[0]) == self._alphabet.spell(spelling[0])

    def _best(
        self, first_char: str, distances: dict[int, int]
    ) -> tuple[str, int, float]:
        """Return the closest term's spelling, edits and weight. Ties go to the highest weight."""
        edits = min(distances.values())

        def compute_weight(term: Term) -> float:
            if not edits:
                return term.weight
            factor = (
                1
                if self.begin_alike(first_char, term.spelling)
                else term.first_letter_share
            )
            return factor * term.misspelt_weight / edits

        terms = [
            self.terms[idx] for idx, distance in distances.items() if distance == edits
        ]
        weight, spelling = max((compute_weight(term), term.spelling) for term in terms)
        return spelling, edits, weight

    @cached_property
    def _alphabet(self) -> Alphabet:
        return Alphabet(
            [term.spelling for term in self.terms], LEET_SUBSTITUTIONS, JOINERS
        )

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton([term.pattern for term in self.terms], self._alphabet)


def _find_quote_boundaries(text: str) -> list[int]:
    if not any(mark in text for mark in "\"'„“«‘>"):
        return []
    return [
        offset for match in _QUOTATION_PATTERN.finditer(text) for offset in match.span()
    ]


def _context_score(quoted: bool, before: list[str], after: list[str]) -> float:
    if quoted:
        return QUOTED
    if REPORTED_SPEECH_WORDS.intersection(before) or NEGATION_WORDS.intersection(
        before[-3:]
    ):
        return MENTIONED
    return ADDRESSED if SECOND_PERSON_WORDS.intersection(before + after) else 1.0
