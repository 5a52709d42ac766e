"""SentencePiece encoding and decoding using the transducers in :mod:`revload.llm.transducers`.

Both are map-only. The compiled model is broadcast; its size depends only on the vocabulary.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.llm.arrays import (
    IntCache,
    hash_spans,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from revload.llm.corpus import sanitize_text
from revload.llm.transducers import (
    SPACE_MARK,
    LITERAL_PIECE_TYPES,
    ByteFallback,
    Lexicon,
    ModelProto,
    Normaliser,
    Piece,
    UnknownRunFallback,
    check_supported,
    read_model,
)
from revload.llm.words import utf8_bytes
from revload.llm.workers import make_batch_udf

CACHED_IDS = 6_000_000

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, matching the SentencePiece library's output.

    BPE and unigram models are supported, with or without a character map, user-defined pieces and
    byte fallback. Models whose output would differ from the library's raise ``ValueError``. Ties
    between unigram paths go to the one with the longer last piece, whereas in the library they can
    depend on floating-point rounding. No BOS or EOS id is added.

    Null and empty texts produce no ids, long texts are not truncated, duplicate rows are each
    encoded, and empty input gives empty output. Other columns pass through; an existing ``ids``
    column is overwritten.
    """
    encode_udf = make_batch_udf(
        docs.sparkSession, _Encoder(read_model(model_path)), "array<int>"
    )
    return docs.withColumn("ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing one.

    Null arrays and control ids decode to an empty string. Null and out-of-vocabulary ids decode to
    the unknown piece, and each invalid UTF-8 byte to U+FFFD.
    """
    decode_udf = make_batch_udf(
        df.sparkSession, _Decoder(read_model(model_path)), "string"
    )
    return df.withColumn(
        "text", decode_udf(F.coalesce(F.col("ids").cast("array<long>"), F.array()))
    )


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode as in :func:`encode`, also adding ``n_tokens`` and a ``round_trip`` flag.

    The flag is true if the ids decode to the input text. It is false where encoding is lossy:
    U+2581 decodes to a space, a character map rewrites characters, and without byte fallback all
    unknown characters decode to the same string.
    """
    model = read_model(model_path)
    round_trip_fn = partial(_round_trip, _Encoder(model), _Decoder(model))
    return_type = "struct<ids: array<int>, same: boolean>"
    result = make_batch_udf(docs.sparkSession, round_trip_fn, return_type)(
        sanitize_text()
    )
    return docs.withColumns(
        {
            "ids": result.ids,
            "n_tokens": F.size(result.ids).cast("long"),
            "round_trip": result.same,
        }
    )


class _Encoder:
    """Transducer cascade that caches the best path for each segment between cut points."""

    def __init__(self, model: ModelProto):
        check_supported(model)
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._fallback = (
            ByteFallback if model.trainer_spec.byte_fallback else UnknownRunFallback
        )(model)
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._ids) > CACHED_IDS:
            self._forget()
        code_points, offsets = self._normaliser.apply(texts)
        cuts = self._lexicon.cut_points(code_points, offsets)
        starts, sizes = cuts[:-1], np.diff(cuts)
        path_indices = self._paths.get(
            hash_spans(code_points, starts, cuts[1:]),
            lambda misses: self._search(
                code_points[concat_ranges(starts[misses], sizes[misses])], sizes[misses]
            ),
        )
        lengths = self._offsets[path_indices + 1] - self._offsets[path_indices]
        ids = self._ids[concat_ranges(self._offsets[path_indices], lengths)]
        ids, id_offsets = self._fallback.join(
            ids, lengths_to_offsets(lengths)[np.searchsorted(cuts, offsets)]
        )
        return list_array(id_offsets, ids)

    def _search(self, code_points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute and cache the best paths of concatenated segments; return their cache indices."""
        offsets = lengths_to_offsets(sizes)
        ids, id_offsets = self._fallback.apply(
            code_points, self._lexicon.shortest_paths(code_points, offsets)
        )
        path_indices = len(self._offsets) - 1 + np.arange(len(sizes))
        self._offsets = np.append(
            self._offsets, len(self._ids) + id_offsets[offsets[1:]]
        )
        self._ids = np.append(self._ids, ids)
        return path_indices

    def _forget(self) -> None:
        self._paths = IntCache(math.inf)
        self._offsets, self._ids = np.zeros(1, np.int64), np.zeros(0, np.int32)


class _Decoder:
    """Deterministic inverse cascade: maps ids to bytes, stripping a text's leading space marker."""

    def __init__(self, model: ModelProto):
        check_supported(model)
        spec = model.normalizer_spec
        self._size = len(model.pieces)
        self._unknown = model.trainer_spec.unk_id
        self._squeezes = spec.remove_extra_whitespaces

        def decode_piece(piece: Piece, prefix: str) -> bytes:
            if piece.type == Piece.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            if piece.type in LITERAL_PIECE_TYPES:
                return (
                    piece.piece.removeprefix(prefix).replace(SPACE_MARK, " ").encode()
                )
            return (
                model.trainer_spec.unk_surface.encode()
                if piece.type == Piece.UNKNOWN
                else b""
            )

        dummy_prefix = SPACE_MARK if spec.add_dummy_prefix or self._squeezes else ""
        surfaces = [
            decode_piece(piece, prefix)
            for prefix in ("", dummy_prefix)
            for piece in model.pieces
        ]
        self._bytes, offsets = utf8_bytes(pa.array(surfaces, pa.binary()))
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._size), self._unknown, ids)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        is_nonempty = self._lengths[ids + self._size * self._squeezes] > 0
        nonempty_idx = np.append(np.flatnonzero(is_nonempty), len(ids))
        prefix_ends = np.minimum(
            nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])] + 1, offsets[1:]
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += self._size

        lengths = self._lengths[ids]
        data = self._bytes[concat_ranges(self._starts[ids], lengths)].tobytes()
        bounds = lengths_to_offsets(lengths)[offsets].tolist()
        return pa.array(
            [_decode_utf8(data[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string()
        )


def _round_trip(encoder: _Encoder, decoder: _Decoder, texts: pa.Array) -> pa.Array:
    ids = encoder(texts)
    return pa.StructArray.from_arrays(
        [ids, pc.equal(decoder(ids), texts)], ["ids", "same"]
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
