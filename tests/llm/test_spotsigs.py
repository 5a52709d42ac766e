"""Test SpotSigs signatures and similarity matching against a set-based reference."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
import regex
from pyspark.sql import functions as F

from revload.llm import spotsigs
from revload.llm.spotsigs import SpotSigs
from revload.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    make_documents_df,
    table,
)
from tests.results import get_physical_plan, collect_sorted_rows


def reference_spot_signatures(text, scheme=SpotSigs()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(anchor, following_words):
        content_words = [word for word in following_words if word not in scheme.anchors]
        return (
            anchor,
            *content_words[scheme.distance - 1 :: scheme.distance][
                : scheme.chain_length
            ],
        )

    signatures = {
        build_chain(word, words[n + 1 :])
        for n, word in enumerate(words)
        if word in scheme.anchors
    }
    starts = [*range(1 if signatures else len(words))]
    for is_anchor, run in groupby(
        range(len(words)), lambda n: words[n] in scheme.anchors
    ):
        if not is_anchor and len(positions := list(run)) >= scheme.long_run:
            starts += positions
    return signatures | {build_chain("", words[n:]) for n in starts}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def make_overlapping_texts():
    rng = random.Random(3)
    words = [rng.choice(["the", "of", word, word]) for word in random_words(rng, 400)]
    starts = [rng.choice([0, 0, 200]) + rng.randrange(25) for _ in range(90)]
    return [
        " ".join(words[start : start + rng.choice([60, 70, 90, 150])])
        for start in starts
    ]


def test_signature_contains_anchor_and_following_content_words():
    assert reference_spot_signatures(
        "At a rally to kick off the campaign", SpotSigs(("a", "to", "the"))
    ) == {
        ("", "at", "rally"),
        ("a", "rally", "kick"),
        ("to", "kick", "off"),
        ("the", "campaign"),
    }


@pytest.mark.parametrize("scheme", [SpotSigs(), SpotSigs(("the", "and"), 2, 3)])
def test_similarity_equals_jaccard_of_signature_sets(spark, scheme):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + make_overlapping_texts()
    pairs = [
        *zip(texts, texts[1:]),
        *zip(texts, texts),
        ("The CAT, sat!", "the cat sat"),
    ]
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    signatures_df = pairs_df.select(
        "n", *(scheme.signatures(F.col(side)).alias(side) for side in "ab")
    )
    a, b = F.col("a"), F.col("b")
    result_df = signatures_df.select(
        "n", F.size(a), spotsigs.likeness(a, b), spotsigs.is_similar(a, b, 0.5)
    )
    set_pairs = [
        (
            reference_spot_signatures(left, scheme),
            reference_spot_signatures(right, scheme),
        )
        for left, right in pairs
    ]
    expected = [
        (n, len(s[0]), jaccard(*s), jaccard(*s) >= 0.5) for n, s in enumerate(set_pairs)
    ]
    assert collect_sorted_rows(result_df) == expected
    assert "Python" not in get_physical_plan(result_df)


def test_long_runs_without_anchors_produce_signatures_regardless_of_context(spark):
    def make_listing(prefix, length):
        return " ".join(f"{prefix}{n}" for n in range(length))

    items = make_listing("item", 200)
    banner = "Welcome to the home of the best lists"
    texts = [
        items,
        f"{items} and more",
        f"{banner} {items}",
        f"{banner} {make_listing('part', 200)}",
    ]
    texts += [f"the {make_listing('item', length)} of ours" for length in (15, 16)]
    rows_by_id = collect_by_id(spotsigs.fingerprint(make_documents_df(spark, texts)))
    no_anchor, one_anchor, with_banner, other_listing, short_run, long_run = (
        set(rows_by_id[n].signatures) for n in range(6)
    )
    assert (
        jaccard(no_anchor, one_anchor) > 0.95 and jaccard(no_anchor, with_banner) > 0.95
    )
    assert jaccard(with_banner, other_listing) < 0.05
    assert (len(short_run), len(long_run)) == (3, 18)


def test_equal_texts_have_equal_fingerprints(spark):
    docs = make_documents_df(spark, ["the cat sat", "the cat sat", "a dog", None])
    rows_by_id = collect_by_id(spotsigs.fingerprint(docs))
    assert (
        rows_by_id[0].fingerprint
        == rows_by_id[1].fingerprint
        != rows_by_id[2].fingerprint
    )
    assert [int(part, 16) for part in rows_by_id[0].fingerprint.split()] == rows_by_id[
        0
    ].signatures
    assert rows_by_id[3].fingerprint == ""


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_finds_all_similar_pairs_of_distinct_signature_sets(spark, threshold):
    texts = make_overlapping_texts() + EDGE_CASE_TEXTS * 2
    members_df, pairs_df = spotsigs.find_similar_pairs(
        spotsigs.fingerprint(make_documents_df(spark, texts)), threshold
    )
    sets = [reference_spot_signatures(text) for text in texts]
    representative_ids = [
        sets.index(signatures) if signatures else n for n, signatures in enumerate(sets)
    ]
    assert collect_sorted_rows(members_df) == list(enumerate(representative_ids))
    assert collect_sorted_rows(pairs_df) == [
        (i, j, jaccard(sets[i], sets[j]))
        for i, j in combinations(sorted(set(representative_ids)), 2)
        if sets[i] and jaccard(sets[i], sets[j]) >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_classes_are_connected_components_of_similar_pairs(spark, threshold):
    texts = make_overlapping_texts() + EDGE_CASE_TEXTS * 2
    sets, labels = [reference_spot_signatures(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and jaccard(sets[i], sets[j]) >= threshold:
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    classes_df = spotsigs.classes(
        spotsigs.fingerprint(make_documents_df(spark, texts)), threshold
    )
    assert collect_sorted_rows(classes_df) == list(enumerate(labels))


def test_clusters_near_duplicates_without_materializing_all_pairs(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(spotsigs, "materialize", spy_materialize)
    rows = [(n, [*range(20), 100 + n], "clash") for n in [*range(500), 7]]
    rows += [(None, rows[0][1], None), (500, None, None), (501, [], None)]
    signatures_df = table(
        spark, rows, "doc_id long, signatures array<long>, digest string"
    )
    expected = [(n, 0) for n in [*range(500), 7]] + [
        (None, None),
        (500, 500),
        (501, 501),
    ]
    assert Counter(map(tuple, spotsigs.classes(signatures_df).collect())) == Counter(
        expected
    )
    assert (
        sum(df.count() for df in materialized_dfs if df.columns == ["left", "right"])
        == 499
    )
    assert spotsigs.classes(signatures_df.limit(0)).isEmpty()
