"""A Levenshtein automaton intersected with a lexicon trie, for fuzzy word matching.

Each state of the product automaton is a set of positions: trie nodes with their edit distances.
Edits are insertions, deletions, substitutions and adjacent transpositions. The DFA is built lazily,
so once its transitions are cached a word costs one table lookup per character regardless of lexicon
size, and most words reach the dead state within a few characters. Each symbol has a second
transition for when it may be skipped as padding.
"""

from typing import NamedTuple

import numpy as np

from revload.llm.words import Alphabet, WordSpans

_DEAD, _START = 0, 1
_ROOT = 0
_NO_PENDING = -1
_MAX_ARCS = 2**24


class Pattern(NamedTuple):
    """Matches words within ``edits`` edits of ``spelling``, or by prefix if ``is_stem`` is set."""

    spelling: str
    edits: int = 0
    is_stem: bool = False


class LexiconAutomaton:
    """Matches words to patterns, allowing no edits in the first ``exact_prefix`` characters."""

    def __init__(
        self, patterns: list[Pattern], alphabet: Alphabet, exact_prefix: int = 0
    ):
        self._labels = 2 * alphabet.size
        self._children: list[dict[int, int]] = [{}]
        self._editable = [exact_prefix == 0]
        self._budgets = [max((pattern.edits for pattern in patterns), default=0)]
        self._endings: dict[int, list[tuple[int, int]]] = {}
        self._tails: dict[int, int] = {}
        for pattern_id, pattern in enumerate(patterns):
            node = _ROOT
            max_edits = 0 if pattern.is_stem else pattern.edits
            for depth, symbol in enumerate(alphabet.spell(pattern.spelling), 1):
                if symbol not in self._children[node]:
                    self._children[node][symbol] = self._new_node(depth >= exact_prefix)
                node = self._children[node][symbol]
                self._budgets[node] = max(self._budgets[node], max_edits)
            self._endings.setdefault(node, []).append((pattern_id, max_edits))
            if pattern.is_stem:
                suffix_node = self._tails.get(node) or self._new_node(editable=False)
                self._tails |= {node: suffix_node, suffix_node: suffix_node}
                self._endings.setdefault(suffix_node, []).append((pattern_id, 0))
        self._restart()

    def search(
        self, words: WordSpans, padding: np.ndarray | None = None
    ) -> list[tuple[int, dict[int, int]]]:
        """Return ``(word index, {pattern index: edit distance})`` for each matching word.

        Characters flagged in ``padding`` are consumed or skipped, whichever needs fewer edits.
        """
        if self._arcs.size > _MAX_ARCS:
            self._restart()
        if padding is None:
            padding = np.zeros(len(words.data), bool)
        final_states = np.zeros(len(words.starts), np.int32)
        active = np.arange(len(final_states))
        cursors = words.starts
        states = np.full(len(final_states), _START, np.int32)
        while len(active):
            labels = 2 * words.data[cursors].astype(np.int32) + padding[cursors]
            states = self._follow(states * self._labels + labels)
            cursors = cursors + 1
            at_end = cursors == words.ends[active]
            final_states[active[at_end]] = states[at_end]
            remaining = np.flatnonzero(~at_end & (states != _DEAD))
            active = active[remaining]
            cursors = cursors[remaining]
            states = states[remaining]
        matched = np.flatnonzero(
            np.frombuffer(bytes(self._accepts), bool)[final_states]
        )
        return [
            (word_idx, self._matches[final_states[word_idx]])
            for word_idx in matched.tolist()
        ]

    def _new_node(self, editable: bool) -> int:
        self._children.append({})
        self._editable.append(editable)
        self._budgets.append(0)
        return len(self._children) - 1

    def _restart(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._positions: list[frozenset] = []
        self._matches: list[dict[int, int]] = []
        self._accepts = bytearray()
        self._arcs = np.full(64 * self._labels, -1, np.int32)
        self._state({})
        self._state(self._reach({}, _ROOT, 0))

    def _follow(self, arcs: np.ndarray) -> np.ndarray:
        for arc in np.unique(arcs[self._arcs[arcs] < 0]).tolist():
            target = self._state(self._step(*divmod(arc, self._labels)))
            self._arcs[arc] = target
        return self._arcs[arcs]

    def _step(self, state: int, label: int) -> dict[tuple[int, int], int]:
        """Return the positions after one symbol. A partial transposition has a pending symbol."""
        symbol, is_padding = divmod(label, 2)
        reached = dict(self._positions[state]) if is_padding else {}
        for (node, pending), edits in self._positions[state]:
            if pending != _NO_PENDING:
                if pending == symbol:
                    self._reach(reached, node, edits)
                continue
            if symbol in self._children[node]:
                self._reach(reached, self._children[node][symbol], edits)
            if node in self._tails:
                self._reach(reached, self._tails[node], edits)
            if self._editable[node] and edits < self._budgets[node]:
                self._reach(reached, node, edits + 1)
                for label, child in self._children[node].items():
                    self._reach(reached, child, edits + 1)
                    if symbol in self._children[child]:
                        self._reach(
                            reached, self._children[child][symbol], edits + 1, label
                        )
        return reached

    def _reach(
        self, reached: dict, node: int, edits: int, pending: int = _NO_PENDING
    ) -> dict:
        """Add a position and every position reachable from it by deletions."""
        if edits < reached.get((node, pending), self._budgets[node] + 1):
            reached[node, pending] = edits
            if (
                pending == _NO_PENDING
                and self._editable[node]
                and edits < self._budgets[node]
            ):
                for child in self._children[node].values():
                    self._reach(reached, child, edits + 1)
        return reached

    def _state(self, reached: dict[tuple[int, int], int]) -> int:
        positions = frozenset(reached.items())
        if positions not in self._numbers:
            self._numbers[positions] = len(self._positions)
            self._positions.append(positions)
            matches = {
                pattern_id: edits
                for (node, pending), edits in positions
                for pattern_id, max_edits in self._endings.get(node, ())
                if pending == _NO_PENDING and edits <= max_edits
            }
            self._matches.append(matches)
            self._accepts.append(bool(matches))
            if len(self._positions) * self._labels > len(self._arcs):
                self._arcs = np.append(self._arcs, np.full_like(self._arcs, -1))
        return self._numbers[positions]
