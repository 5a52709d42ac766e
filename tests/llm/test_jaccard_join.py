"""Test PartEnum signatures and the Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from revload.definitions import load_definition
from revload.llm import queries
from revload.llm.arrays import mix64
from revload.llm.jaccard_join import (
    CellLimits,
    drop_near_duplicates,
    count_links,
    near_duplicate_classes,
    similar_pairs,
)
from revload.llm.partenum import BANDS, PartEnum
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_words,
    random_words,
    make_documents_df,
    run_sql,
    table,
)
from tests.results import assert_same_rows, collect_sorted_rows


def shingles(text, length=5):
    words = ascii_words(text)
    return {
        tuple(words[n : n + length])
        for n in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_similarity_classes(texts, shingle_length, threshold_percent):
    shingle_sets, labels = [shingles(text, shingle_length) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingle_set), labels[i]) for i, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts():
    """Generate duplicates, variants around the threshold, sliding windows and shared boilerplate."""
    rng = random.Random(6)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            random_words(rng, 1)[0] if n in positions else word
            for n, word in enumerate(words)
        ]

    page, footer, story = (random_words(rng, size) for size in (90, 40, 400))
    word_lists = [page] * 60 + [
        replace_random_words(page, rng.randrange(1, 4)) for _ in range(120)
    ]
    word_lists += [story[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [random_words(rng, rng.randrange(40)) + footer for _ in range(100)]
    word_lists += [
        random_words(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(100)
    ]
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize("length", [1, 5])
def test_sets_contain_distinct_shingles(length):
    texts = [text or "" for text in make_near_duplicate_texts()]
    features, sizes = PartEnum(length).sets(pa.array(texts))
    assert sizes.tolist() == [len(shingles(text, length)) for text in texts]
    assert len(set(features)) == len(
        set().union(*(shingles(text, length) for text in texts))
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1.0])
@pytest.mark.parametrize(("parts", "skipped"), [(3, 1), (1, 0), (4, 2)])
def test_signature_overlap_at_threshold_exceeds_spare_count(threshold, parts, skipped):
    scheme = PartEnum(threshold=threshold, parts=parts, skipped=skipped)
    rng = random.Random(1)
    numerator, denominator = scheme.ratio
    for num_shared in [*range(1, 70), *range(1, 12), 127, 128, 129, 1_000] * 3:
        num_differing = num_shared * (denominator - numerator) // numerator
        num_left_only = rng.choice(
            [0, num_differing // 2, rng.randint(0, num_differing)]
        )
        features = mix64(np.arange(num_shared + num_differing) + rng.randrange(2**40))
        left = features[: num_left_only + num_shared]
        right = features[num_left_only:]
        sizes = np.array([len(left), len(right)])
        signatures, set_ids = scheme.signatures(np.concatenate([left, right]), sizes)
        band = (int(sizes.min()) - 1).bit_length()
        shared_signatures = np.intersect1d(
            signatures[set_ids == 0], signatures[set_ids == 1]
        )
        assert np.count_nonzero(shared_signatures % BANDS == band) > scheme.spares[band]


def test_disjoint_sets_share_no_signature():
    sizes = np.arange(2_000) % 60
    signatures, _ = PartEnum().signatures(mix64(np.arange(sizes.sum())), sizes)
    assert len(set(signatures)) == len(signatures)


@pytest.mark.parametrize(
    ("length", "percent", "cell"),
    [
        (5, 80, CellLimits()),
        (5, 80, CellLimits(documents=12)),
        (2, 60, CellLimits(shingles=3_000)),
    ],
)
def test_near_duplicate_classes_match_brute_force(spark, length, percent, cell):
    texts = make_near_duplicate_texts()
    classes_df = near_duplicate_classes(
        make_documents_df(spark, texts), PartEnum(length, percent / 100), cell
    )
    assert collect_sorted_rows(classes_df) == brute_force_similarity_classes(
        texts, length, percent
    )


def test_similar_pairs_of_distinct_texts_are_reported_once(spark):
    texts = make_near_duplicate_texts()
    members_df, pairs_df = similar_pairs(
        make_documents_df(spark, texts), cell=CellLimits(documents=25)
    )
    sets = [shingles(text) for text in texts]
    representative_ids = [
        texts.index(text) if sets[n] else n for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(members_df) == list(enumerate(representative_ids))
    assert collect_sorted_rows(pairs_df) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in combinations(sorted(set(representative_ids)), 2)
        if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    ]


def test_counts_links_per_row(spark):
    texts = make_near_duplicate_texts()
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    sets = [set() if i is None else shingles(text) for i, text in rows]
    link_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    actual = count_links(table(spark, rows), cell=CellLimits(documents=25)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, n) for (i, _), n in zip(rows, link_counts)
    )
    assert count_links(
        table(spark, [], "doc_id long, text string, copies int")
    ).isEmpty()


def test_skewed_duplicate_group_forms_one_class(spark):
    texts = [
        "the same short text here" if n % 4 else f"text number {n}"
        for n in range(4_000)
    ]
    actual = collect_sorted_rows(
        near_duplicate_classes(make_documents_df(spark, texts))
    )
    assert actual == [(n, 1, 1 if n % 4 else n) for n in range(4_000)]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (7, "a b c d e f g h", "4 of the next one's 5 shingles: exactly the threshold"),
        (3, "A b c d e f g h i", "stays"),
        (3, "A b c d e f g h i", "stays"),
        (4, "a b c d e f g", "stays"),
        (None, "a b c d e f g", "stays"),
        (5, None, "stays"),
        (6, None, "stays"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, node string")
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "node")) == [
        (i, "stays") for i in (3, 4, 5, 6, None)
    ]


def test_query_matches_sql_definition(spark, books):
    expected = run_sql(books["medium"], load_definition("near_duplicate_classes"))
    assert_same_rows(queries.near_duplicate_classes(spark, books["medium"]), expected)
