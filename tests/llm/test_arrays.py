"""Test the array helpers against dict, slice and regex reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revload.llm import shards
from revload.llm.arrays import HashIndex, IntCache, hash_spans, lengths_to_offsets
from revload.llm.shards import pack, unpack
from revload.llm.words import Alphabet, split_on_whitespace, code_points
from revload.llm.workers import ship_package, slice_by_size
from tests.llm.corpora import ascii_words
from tests.results import get_physical_plan

quick_settings = settings(max_examples=60, deadline=None, database=None)
keys = st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=80)


@quick_settings
@given(keys, keys)
def test_hash_index_assigns_ids_in_insertion_order(inserted, queried):
    distinct = list(dict.fromkeys(inserted))
    index = HashIndex(tuple(distinct[:5]))
    index.add(np.array(distinct[5:], np.uint64))
    expected = [
        distinct.index(key) if key in distinct else -1 for key in inserted + queried
    ]
    assert index.find(np.array(inserted + queried, np.uint64)).tolist() == expected


def test_cache_computes_each_key_once_until_full():
    cache, computed = IntCache(capacity=3), []

    def cached_double(*queried):
        queried = np.array(queried, np.uint64)
        return cache.get(
            queried,
            lambda misses: computed.extend(queried[misses]) or 2 * queried[misses],
        ).tolist()

    assert cached_double(5, 6, 5) == [10, 12, 10]
    assert cached_double(6, 7, 8) == [12, 14, 16]
    assert cached_double(5) == [10]
    assert computed == [5, 6, 7, 8, 5]


@quick_settings
@given(st.lists(st.text("ab\0", min_size=1, max_size=20), max_size=40))
def test_span_hashes_match_iff_spans_are_equal(spans):
    offsets = lengths_to_offsets([len(span) for span in spans])
    hashes = hash_spans(
        np.frombuffer("".join(spans).encode(), np.uint8), offsets[:-1], offsets[1:]
    )
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


@quick_settings
@given(st.lists(st.text("aZÉ \t\n\x0b\x1c ", max_size=12), min_size=1, max_size=6))
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts])[1:])
    tokens = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    actual = [tokens[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
    assert actual == [ascii_words(text) for text in texts]


def test_joiners_count_only_between_word_characters():
    texts = ["@a b@c d* É$1", "*", "", "e@"]
    words = Alphabet(["abc"], {"@": "a", "$": "s"}, "@*").words(
        *code_points(pa.array(texts))
    )
    tokens = ["".join(texts)[a:b] for a, b in zip(words.starts, words.ends)]
    assert tokens == ["a", "b@c", "d", "É$1", "e"]


@quick_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=30))
def test_pack_unpack_round_trip(values):
    column = np.array(values, np.int64)
    assert unpack(pack(column, column[::-1])).tolist() == [values, values[::-1]]


@pytest.mark.parametrize(("most_parcels", "relays"), [(4_096, 0), (4, 2)])
def test_scatter_routes_rows_in_order_across_shuffles(
    spark, monkeypatch, most_parcels, relays
):
    def assign_targets(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield ids % 50 - 7, ids

    monkeypatch.setattr(shards, "MOST_PARCELS", most_parcels)
    ship_package(spark)
    packed_df = shards.scatter(
        spark.range(3_000, numPartitions=3), assign_targets, targets=50
    )
    assert get_physical_plan(packed_df).count("Exchange") == relays
    by_target = dict(
        shards.group_by_target(packed_df.toArrow().sort_by("target").to_batches(7))
    )
    actual = {
        target: sorted(ids, key=lambda n: n // 1_000)
        for target, (ids,) in by_target.items()
    }
    assert actual == {
        target - 7: list(range(target, 3_000, 50)) for target in range(50)
    }


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["abc", "", "x" * 50, "de", "fgh", "ijklm"])
    chunks = [texts[row_slice].to_pylist() for row_slice in slice_by_size(texts, 8)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[:-1])) <= 8 for chunk in chunks)
    assert slice_by_size(texts[:0], 8) == []
