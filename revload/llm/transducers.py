"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

    ids = shortest path of  text o CharacterMap o Normaliser o Lexicon o BpeAcceptor o ByteFallback

Weights use the tropical semiring: they are summed along a path, and the minimum-weight path wins.
In a unigram model, a piece's weight is its negative log probability. A BPE model has no such
weights, but a piece sequence is a valid encoding if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so
``BpeAcceptor`` assigns infinite weight to all other pairs. User-defined pieces have the lowest
weights in both model types. Each transducer is vectorized over a batch of inputs.
"""

import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from revload.llm.arrays import HashIndex, IntCache, lengths_to_offsets
from revload.llm.character_map import CharacterMap, longest_match_pattern
from revload.llm.words import decode_code_points, code_points

SPACE_MARK = "▁"

Piece = ModelProto.SentencePiece

# Piece types that match their text literally.
LITERAL_PIECE_TYPES = (Piece.NORMAL, Piece.USER_DEFINED)

_UNKNOWN_PENALTY = 10.0
_USER_BONUS_PER_BYTE = 0.1
_CODE_POINT_BITS = 21
_PAIR_BITS = 10

# Longer inputs are too rare to benefit from vectorization and are faster to process individually.
_MAX_BATCHED_LENGTH = 64


def read_model(path: str | Path) -> ModelProto:
    return ModelProto.FromString(Path(path).read_bytes())


def check_supported(model: ModelProto) -> None:
    """Raise ``ValueError`` if the cascade cannot match SentencePiece's encoding for this model."""
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    vocab = {piece.piece for piece in model.pieces if piece.type == Piece.NORMAL}
    checks = {
        "is neither BPE nor unigram": trainer_spec.model_type > TrainerSpec.BPE,
        "rewrites decoded text": model.denormalizer_spec.precompiled_charsmap,
        "marks spaces in an unusual way": (
            trainer_spec.treat_whitespace_as_suffix
            or not normalizer_spec.escape_whitespaces
        ),
        "has unused pieces": any(piece.type == Piece.UNUSED for piece in model.pieces),
        "has pieces with characters that are no pieces": set("".join(vocab)) - vocab,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"cannot compile a model that {' and '.join(errors)}")


class Normaliser:
    """A three-state transducer for space escaping, the dummy prefix and extra-space removal.

    An arc emits nothing (0), its input character (1), or a space mark and that character (2). The
    model's character map, if any, is applied first.
    """

    IN_WORD, AFTER_SPACE, START = range(3)

    def __init__(self, model: ModelProto):
        spec = model.normalizer_spec
        charsmap = spec.precompiled_charsmap
        user_pieces = list(_user_pieces(model).values())
        self._map = CharacterMap(charsmap, user_pieces) if charsmap else None
        self._squeezes = spec.remove_extra_whitespaces
        self._marks_erased_texts = spec.add_dummy_prefix and not self._squeezes
        at_start = 1 + spec.add_dummy_prefix
        on_other = [1, 2, at_start] if self._squeezes else [1, 1, at_start]
        on_space = [0, 0, 0] if self._squeezes else on_other
        self._writes = np.array([on_other, on_space], np.uint8).T.ravel()

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and each text's offset into them."""
        if self._map is None:
            return self._mark_spaces(texts)
        points, offsets = self._mark_spaces(self._map.apply(texts))
        became_empty = (np.diff(offsets) == 0) & (
            pc.binary_length(texts).to_numpy() > 0
        )
        needs_prefix = became_empty & self._marks_erased_texts
        points = np.insert(points, offsets[:-1][needs_prefix], ord(SPACE_MARK))
        return points, offsets + lengths_to_offsets(needs_prefix)

    def _mark_spaces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._squeezes:
            texts = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARK}")
        points, offsets = code_points(texts)
        is_space = points == ord(" ")
        states = np.full(len(points) + 1, self.IN_WORD, np.uint8)
        states[1:] += is_space * np.uint8(self.AFTER_SPACE)
        states[offsets] = self.START
        lengths = self._writes[2 * states[:-1] + is_space]
        output_offsets = lengths_to_offsets(lengths)
        output = np.repeat(
            np.where(is_space, np.uint32(ord(SPACE_MARK)), points), lengths
        )
        output[output_offsets[:-1][lengths == 2]] = ord(SPACE_MARK)
        return output, output_offsets[offsets]


class BpeAcceptor:
    """An acceptor for valid BPE piece sequences. Its state is the last piece read.

    Every pair of pieces is a potential arc, so arcs are compiled lazily and cached.
    """

    def __init__(self, model: ModelProto):
        self._spellings = [
            p.piece if p.type == Piece.NORMAL else "" for p in model.pieces
        ]
        self._scores = {
            p.piece: p.score for p in model.pieces if p.type == Piece.NORMAL
        }
        self._arcs = IntCache(2**21)

    def weights(self, states: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        def compile_arcs(misses: np.ndarray) -> list[bool]:
            return list(
                map(self.has_arc, states[misses].tolist(), piece_ids[misses].tolist())
            )

        keys = (states.astype(np.int64) << 32 | piece_ids).view(np.uint64)
        return np.where(self._arcs.get(keys, compile_arcs), 0.0, np.inf)

    def has_arc(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenated text of two pieces yields the same pair."""
        pair = list(filter(None, (self._spellings[left], self._spellings[right])))
        parts = list("".join(pair))
        while len(parts) > 1:
            scores = [
                self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
            ]
            if max(scores) == -np.inf:
                break
            merge_idx = scores.index(max(scores))
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == pair


class Lexicon:
    """The Kleene closure of a trie that maps a piece's characters to its id and weight.

    An out-of-vocabulary character loops back to the root and emits the unknown id.
    """

    def __init__(self, model: ModelProto):
        pieces = {
            i: piece
            for i, piece in enumerate(model.pieces)
            if piece.type in LITERAL_PIECE_TYPES
        }
        self._unknown = model.trainer_spec.unk_id
        self._lengths = np.ones(len(model.pieces), np.int64)
        self._joinable = np.zeros(1 << 2 * _PAIR_BITS, bool)
        arcs, outputs = {}, {0: self._unknown}
        for piece_id, piece in pieces.items():
            state = 0
            for char in piece.piece:
                state = arcs.setdefault(
                    state << _CODE_POINT_BITS | ord(char), len(arcs) + 1
                )
            outputs[state], self._lengths[piece_id] = piece_id, len(piece.piece)
            outputs.setdefault(arcs[ord(piece.piece[0])], self._unknown)
        self._trie = arcs
        self._arcs = HashIndex(tuple(arcs))
        self._writes = np.array(
            [outputs.get(state, -1) for state in range(len(arcs) + 1)], np.int32
        )
        points, offsets = code_points(
            pa.array([piece.piece for piece in pieces.values()])
        )
        self._joinable[np.delete(_pair_codes(points), offsets[1:-1] - 1)] = True

        user_pieces = _user_pieces(model)
        self._unmerged = None
        if model.trainer_spec.model_type == TrainerSpec.BPE:
            self._weights = np.ones(len(model.pieces))
            self._order = BpeAcceptor(model)
            self._unmerged = (
                re.compile(longest_match_pattern(list(user_pieces.values())))
                if user_pieces
                else None
            )
        else:
            self._weights = -np.array([piece.score for piece in model.pieces])
            self._order = None
            self._weights[self._unknown] = (
                self._weights[list(pieces)].max() + _UNKNOWN_PENALTY
            )
        for piece_id, piece_text in user_pieces.items():
            self._weights[piece_id] = -_USER_BONUS_PER_BYTE * (
                len(piece_text.encode()) - 1
            )

    def cut_points(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return positions no piece spans, where all paths reach the root and the search can split.

        BPE isolates leftmost-longest matches of user-defined pieces before applying any merges.
        """
        is_boundary = np.ones(len(points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_pair_codes(points)]
        is_boundary[offsets] = True
        if self._unmerged:
            joined = decode_code_points(points)
            for text_span in pairwise(offsets.tolist()):
                for match in self._unmerged.finditer(joined, *text_span):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[match.start()] = is_boundary[match.end()] = True
        return np.flatnonzero(is_boundary)

    def shortest_paths(self, points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id the best path emits at each character, or -1. Inputs must be non-empty."""
        output_ids = np.full(len(points), -1, np.int32)
        is_long = np.diff(offsets) > _MAX_BATCHED_LENGTH
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            output_ids[start:end] = self._shortest_path(points[start:end].tolist())
        starts = offsets[:-1][~is_long]
        positions = offsets[1:][~is_long] - 1
        best_ids = self._compose(points, starts, positions)
        while len(positions):
            output_ids[positions] = best_ids[positions]
            positions = positions - self._lengths[best_ids[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return output_ids

    def _shortest_path(self, points: list[int]) -> list[int]:
        """Compute :meth:`shortest_paths` for a single input, without vectorization."""
        can_follow = (
            lru_cache(2**16)(self._order.has_arc) if self._order else lambda *_: True
        )
        distance = [0.0] + [np.inf] * len(points)
        best_ids = [self._unknown] * (len(points) + 1)
        for start in range(len(points)):
            state = 0
            for end in range(start + 1, len(points) + 1):
                state = self._trie.get(state << _CODE_POINT_BITS | points[end - 1], 0)
                piece_id = self._writes.item(state) if state or end == start + 1 else -1
                if piece_id >= 0 and can_follow(best_ids[start], piece_id):
                    cost = distance[start] + self._weights.item(piece_id)
                    if cost < distance[end]:
                        distance[end], best_ids[end] = cost, piece_id
                if not state:
                    break
        output_ids, end = [-1] * len(points), len(points)
        while end:
            output_ids[end - 1] = best_ids[end]
            end -= self._lengths.item(best_ids[end])
        return output_ids

    def _compose(
        self, points: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> np.ndarray:
        """Return the last piece on the best path to each character, relaxing arcs on the fly.

        A composed state consists of an input position, a trie state, and the position where the
        path left the root. One piece per position is enough even with ``BpeAcceptor``, since it
        accepts only one encoding of each prefix.
        """
        start_sentinel = len(points)
        distance = np.append(np.full(len(points), np.inf), 0.0)
        best_ids = np.full(len(points) + 1, self._unknown, np.int32)
        is_last = np.zeros(len(points), bool)
        is_last[last_idx] = True
        cursors = positions = first_idx
        states = np.zeros_like(cursors)
        origins = np.full_like(cursors, start_sentinel)
        while len(cursors):
            targets = (
                self._arcs.find(
                    (states << _CODE_POINT_BITS | points[positions]).view(np.uint64)
                )
                + 1
            )
            piece_ids = self._writes[targets]
            matched = np.flatnonzero((piece_ids >= 0) & ((targets > 0) | (states == 0)))
            piece_ids = piece_ids[matched]
            ends = positions[matched]
            sources = origins[matched]
            costs = distance[sources] + self._weights[piece_ids]
            if self._order:
                costs += self._order.weights(best_ids[sources], piece_ids)
            np.minimum.at(distance, ends, costs)
            is_best = costs == distance[ends]
            best_ids[ends[is_best]] = piece_ids[is_best]

            active = np.flatnonzero((targets > 0) & ~is_last[positions])
            cursors = cursors[~is_last[cursors]] + 1
            positions = np.concatenate([cursors, positions[active] + 1])
            states = np.concatenate([np.zeros_like(cursors), targets[active]])
            origins = np.concatenate([cursors - 1, origins[active]])
        return best_ids


class ByteFallback:
    """A single-state transducer that encodes unknown characters as UTF-8 byte pieces."""

    def __init__(self, model: ModelProto):
        byte_ids = {
            p.piece: i for i, p in enumerate(model.pieces) if p.type == Piece.BYTE
        }
        self._unknown = model.trainer_spec.unk_id
        self._ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )

    def apply(
        self, points: np.ndarray, path_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert ``shortest_paths`` output to token ids and each character's offset into them."""
        is_unknown = path_ids == self._unknown
        counts = (path_ids >= 0).astype(np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], points[is_unknown], "right"
        )
        ids = np.repeat(path_ids, counts)
        unknown_bytes = np.frombuffer(
            decode_code_points(points[is_unknown]).encode(), np.uint8
        )
        ids[ids == self._unknown] = self._ids[unknown_bytes]
        return ids, lengths_to_offsets(counts)

    def join(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated segment ids and text offsets unchanged; no merging is needed."""
        return ids, offsets


class UnknownRunFallback:
    """An alternative to :class:`ByteFallback` that emits one id per run of unknown characters."""

    def __init__(self, model: ModelProto):
        self._unknown = model.trainer_spec.unk_id

    def apply(
        self, points: np.ndarray, path_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return path_ids[path_ids >= 0], lengths_to_offsets(path_ids >= 0)

    def join(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        follows_unknown = np.append(False, ids == self._unknown)
        follows_unknown[offsets] = False
        keep_mask = (ids != self._unknown) | ~follows_unknown[:-1]
        return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _user_pieces(model: ModelProto) -> dict[int, str]:
    return {
        i: p.piece for i, p in enumerate(model.pieces) if p.type == Piece.USER_DEFINED
    }


def _pair_codes(points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points. A collision only causes a missed cut point."""
    low_bits = points & ((1 << _PAIR_BITS) - 1)
    return low_bits[:-1] << _PAIR_BITS | low_bits[1:]
