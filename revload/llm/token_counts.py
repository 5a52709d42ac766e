"""Exact token counts using a map-side, two-tier lookup of pre-token lengths.

A tokenizer never merges across pre-token boundaries, so a text's token count is the sum over its
pre-tokens. The first tier is a broadcast hash table with the lengths of frequent pre-tokens. The
second is a per-worker cache, and the tokenizer library only encodes pre-tokens that miss both.
Pre-tokens are identified by 64-bit hashes and are never shuffled.
"""

import json
import string
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revload.llm.arrays import HashIndex, IntCache, lengths_to_offsets
from revload.llm.corpus import bounded_sample, sanitize_text
from revload.llm.transducers import SPACE_MARK, read_model
from revload.llm.words import WordSpans, utf8_bytes
from revload.llm.workers import SLICE_SIZE, make_batch_udf, ship_package, slice_by_size

# Split pattern used by tokenizers that mark word endings and drop whitespace.
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**17,
    sample_size: int = 4_000,
    cache_size: int = 2**21,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for ``text``, replacing columns with those names.

    ``tokenizer_path`` is a ``tokenizers`` .json or a SentencePiece .model file. Counts match the
    library's without BOS/EOS tokens, truncation or padding. The broadcast table holds the
    ``table_size`` most frequent pre-tokens in ``sample_size`` documents, at about 28 bytes each,
    and each worker caches ``cache_size`` more. These three settings only affect performance.

    Null and empty texts count as 0, and long texts are not truncated. Duplicate rows are each
    counted, and other columns pass through, including nulls. Empty input gives empty output.
    """
    path = Path(tokenizer_path)
    encoder = (
        _SentencePieceEncoder(path) if path.suffix == ".model" else _JsonEncoder(path)
    )

    def build_length_table(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies, text_by_key = Counter(), {}
        for batch in batches:
            for rows in slice_by_size(batch["text"], SLICE_SIZE):
                pre_tokens = encoder.split(batch["text"][rows])
                keys, first_indices, counts = np.unique(
                    pre_tokens.hashes(), True, return_counts=True
                )
                frequencies.update(dict(zip(keys.tolist(), counts.tolist())))
                text_by_key.update(
                    zip(keys.tolist(), _decode_pre_tokens(pre_tokens, first_indices))
                )
                if len(frequencies) > 3 * table_size:
                    frequencies = Counter(dict(frequencies.most_common(table_size)))
                    text_by_key = {key: text_by_key[key] for key in frequencies}
        keys = [key for key, _ in frequencies.most_common(table_size)]
        lengths = np.array(
            encoder.lengths([text_by_key[key] for key in keys]), np.int32
        )
        yield pa.record_batch(
            {"key": np.array(keys, np.uint64).view(np.int64), "length": lengths}
        )

    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = bounded_sample(texts, "doc_id", sample_size)
    table = (
        sample.coalesce(1)
        .mapInArrow(build_length_table, "key long, length int")
        .toArrow()
    )
    count_udf = make_batch_udf(
        docs.sparkSession, _TwoTierCounter(encoder, table, cache_size), "long"
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text()).cast("long"),
            "n_tokens": count_udf(sanitize_text()),
        }
    )


class _TwoTierCounter:
    def __init__(
        self, encoder: "_JsonEncoder | _PieceEncoder", table: pa.Table, cache_size: int
    ):
        self._encoder = encoder
        self._frequent = HashIndex(table["key"].to_numpy().view(np.uint64))
        self._lengths = np.append(table["length"].to_numpy(), np.int32(0))
        self._cache = IntCache(cache_size)

    def __call__(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._encoder.split(texts)
        keys = pre_tokens.hashes()
        table_indices = self._frequent.find(keys)
        lengths = self._lengths[table_indices]
        misses = np.flatnonzero(table_indices < 0)
        lengths[misses] = self._cache.get(
            keys[misses],
            lambda uncached: self._encoder.lengths(
                _decode_pre_tokens(pre_tokens, misses[uncached])
            ),
        )
        return pa.array(np.diff(lengths_to_offsets(lengths)[pre_tokens.offsets]))


class _JsonEncoder:
    """Encoder for a ``tokenizers`` file. Texts are not split if the pre-tokenizer is unsupported."""

    def __init__(self, path: Path):
        self._json = path.read_text(encoding="utf-8")
        config = json.loads(self._json)
        self._edges = np.zeros((256, 256), bool)
        if _splits_at_blanks_and_punctuation(config):
            whitespace = [
                char.encode() for char in map(chr, range(0x3001)) if char.isspace()
            ]
            self._edges[:, list(string.whitespace.encode())] = True
            self._edges[[char_bytes[-1] for char_bytes in whitespace]] = False
            self._edges[
                np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))
            ] = True
            _prevent_token_splits(
                self._edges, [token["content"] for token in config["added_tokens"]]
            )

    def split(self, texts: pa.Array) -> WordSpans:
        return _split_at_boundaries(*utf8_bytes(texts), self._edges)

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        encode = self._tokenizer.encode
        return [
            len(encode(pre_token, add_special_tokens=False)) for pre_token in pre_tokens
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _SentencePieceEncoder:
    """Encoder for a SentencePiece model. Texts are split at boundaries that no piece can span."""

    def __init__(self, path: Path):
        model = read_model(path)
        normalizer = model.normalizer_spec
        self._edges = np.zeros((256, 256), bool)
        self._adds_space = False
        normalizes_text = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        trainer = model.trainer_spec
        if (
            trainer.byte_fallback
            and not trainer.treat_whitespace_as_suffix
            and not normalizes_text
        ):
            self._edges[:128, :128] = True
            _prevent_token_splits(
                self._edges, [p.piece.replace(SPACE_MARK, " ") for p in model.pieces]
            )
            self._adds_space, normalizer.add_dummy_prefix = (
                normalizer.add_dummy_prefix,
                False,
            )
        self._model = model.SerializeToString()

    def split(self, texts: pa.Array) -> WordSpans:
        data, offsets = utf8_bytes(texts)
        if self._adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], 32)
            offsets = offsets + lengths_to_offsets(non_empty)
        return _split_at_boundaries(data, offsets, self._edges)

    def lengths(self, pre_tokens: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(pre_tokens, num_threads=1)]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def _splits_at_blanks_and_punctuation(config: dict) -> bool:
    """Check if pre-tokens always end before a whitespace run and between a letter and punctuation."""
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported_normalizers = [
        {},
        {"type": "NFC"},
        {"type": "Lowercase"},
        collapse_whitespace,
    ]
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    uses_byte_level_regex = first_step.get("type") == "ByteLevel" and first_step.get(
        "use_regex", True
    )
    word_end_config = {
        "pattern": {"Regex": _WORD_END_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    return (
        (uses_byte_level_regex or first_step == {"type": "Split", **word_end_config})
        and all(
            step in supported_normalizers
            for step in normalizer.get("normalizers", [normalizer])
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            step.get("add_prefix_space") for step in [first_step, *remaining_steps]
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(
            token["normalized"] and normalizer for token in config["added_tokens"]
        )
    )


def _prevent_token_splits(can_split: np.ndarray, tokens: list[str]) -> None:
    for token_bytes in map(str.encode, tokens):
        can_split[list(token_bytes[:-1]), list(token_bytes[1:])] = False


def _split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
) -> WordSpans:
    """Split texts between adjacent bytes ``a`` and ``b`` wherever ``can_split[a, b]`` is true."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordSpans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


def _decode_pre_tokens(pre_tokens: WordSpans, indices: np.ndarray) -> list[str]:
    data = pre_tokens.data.tobytes()
    bounds = zip(pre_tokens.starts[indices].tolist(), pre_tokens.ends[indices].tolist())
    return [data[start:end].decode() for start, end in bounds]
