"""Test suffix-tree scores against a reference model trained and evaluated token by token."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revload.llm import queries, shards
from revload.llm.language_model import token_classes, score_documents, token_keys
from revload.llm.suffix_tree import NUM_CLASSES, SuffixTree, TreeSettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_id,
    random_words,
    make_documents_df,
    read_texts,
)

END_TOKEN = ""


@cache
def class_of(token):
    return int(token_classes(token_keys(pa.array([token]))[0])[0])


def get_history_token_pairs(text, depth):
    tokens = [END_TOKEN, *ascii_words(text), END_TOKEN]
    return [
        (tuple(tokens[max(0, n - depth) : n]), tokens[n]) for n in range(1, len(tokens))
    ]


class ReferenceContextTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.words = defaultdict(Counter)
        self.classes = defaultdict(Counter)
        for text in texts:
            for history, token in get_history_token_pairs(text, settings.max_depth):
                for start in range(len(history) + 1):
                    self.words[history[start:]][token] += 1
                    self.classes[history[start:]][class_of(token)] += 1
        divergent = [
            context
            for context in list(self.classes)
            if context and self.diverges(context)
        ]
        self.states = {
            (),
            *(context[n:] for context in divergent for n in range(len(context))),
        }

    def diverges(self, context):
        counts = self.classes[context]
        parent_counts = self.classes[context[1:]]
        settings = self.settings
        total = counts.total()
        dof = max(len(parent_counts) - 1, 1)
        gain = sum(
            n * math.log(n / total / (parent_counts[k] / parent_counts.total()))
            for k, n in counts.items()
        )
        return (
            total >= settings.min_count
            and gain / total >= settings.min_divergence
            and 2 * gain > dof + settings.significance * math.sqrt(2 * dof)
        )

    def class_share(self, state, class_id):
        counts = self.classes[state]
        prior = self.settings.class_prior
        if not state:
            return (counts[class_id] + 1) / (counts.total() + NUM_CLASSES)
        return (counts[class_id] + prior * self.class_share(state[1:], class_id)) / (
            counts.total() + prior
        )

    def log_probability(self, history, token):
        state = next(
            history[n:] for n in range(len(history) + 1) if history[n:] in self.states
        )
        class_id = class_of(token)
        word_prob = max(self.words[()][token], 1) / (self.classes[()][class_id] + 1)
        if state:
            class_count = self.classes[state][class_id]
            prior = self.settings.word_prior * math.sqrt(class_count + 1)
            word_prob = (self.words[state][token] + prior * word_prob) / (
                class_count + prior
            )
        return math.log10(self.class_share(state, class_id) * word_prob)


def assert_base_metrics(rows_by_id, texts, train_ids):
    counts = Counter(
        token for i in train_ids for token in [*ascii_words(texts[i]), END_TOKEN]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert rows_by_id.keys() == texts.keys()
    for i, text in texts.items():
        token_counts = [counts[token] for token in [*ascii_words(text), END_TOKEN]]
        num_known = sum(map(bool, token_counts))
        assert rows_by_id[i][:5] == (
            i,
            i not in train_ids,
            len(token_counts),
            num_known,
            smoothed_total - len(counts) - 1,
        )
        assert rows_by_id[i].base_score == pytest.approx(
            sum(math.log10((n + 1) / smoothed_total) for n in token_counts)
        )


@pytest.mark.parametrize("most_parcels", [4_096, 2], ids=["direct", "relayed"])
def test_scores_match_reference_tree(spark, monkeypatch, most_parcels):
    monkeypatch.setattr(shards, "MOST_PARCELS", most_parcels)
    rng = random.Random(5)
    phrases = ["red fox runs", "old fox sleeps", "The red barn", "an old song"]
    texts = EDGE_CASE_TEXTS + [
        " ".join([*rng.choices(phrases, k=6), *random_words(rng, 2, 60)])
        for _ in range(300)
    ]
    settings = TreeSettings(min_probability=0.003)
    rows_by_id = collect_by_id(
        score_documents(
            make_documents_df(spark, texts), F.col("doc_id") % 5 > 0, settings
        )
    )
    train_ids = {i for i in range(len(texts)) if i % 5}
    assert_base_metrics(rows_by_id, dict(enumerate(texts)), train_ids)

    tree = ReferenceContextTree([texts[i] for i in train_ids], settings)
    assert {("fox",), ("red", "fox"), ("old", "fox")} <= tree.states
    assert ("fox", "runs") not in tree.states
    for i, text in enumerate(texts):
        events = get_history_token_pairs(text, settings.max_depth)
        expected = sum(tree.log_probability(*event) for event in events)
        assert rows_by_id[i].score == pytest.approx(expected)


@pytest.mark.parametrize("share", [0.05, 1.0])
def test_divergent_context_is_retained_below_min_probability(spark, share):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["up", "down", "left"], k=200)) for _ in range(30)]
    texts += ["blue moon rises"] * 12 + ["hurry up now"] * 12 + ["green tea"] * 4
    settings = TreeSettings(min_probability=share)
    rows_by_id = collect_by_id(
        score_documents(
            make_documents_df(spark, texts), F.col("doc_id") % 5 > 0, settings
        )
    )

    tree = ReferenceContextTree(
        [text for i, text in enumerate(texts) if i % 5], settings
    )
    assert {("blue",), ("hurry", "up"), ("up",)} <= tree.states
    assert not tree.diverges(("up",)) and ("green",) not in tree.states
    for i, text in enumerate(texts):
        events = get_history_token_pairs(text, settings.max_depth)
        assert rows_by_id[i].score == pytest.approx(
            sum(tree.log_probability(*event) for event in events)
        )


def test_probabilities_sum_to_one_per_state():
    classes = np.array([3, 3, 9, *range(NUM_CLASSES)])
    unigram_counts = np.array([50, 30, 400, *[0] * NUM_CLASSES])
    context_counts = np.array([40, 0, 2, *[0] * NUM_CLASSES])
    class_counts = np.stack(
        [np.bincount(classes, counts) for counts in (unigram_counts, context_counts)]
    )
    tree = SuffixTree(
        np.array([0, 7], np.uint64),
        np.zeros(2, np.uint64),
        class_counts,
        TreeSettings(),
    )
    for state, counts in enumerate([unigram_counts, context_counts]):
        probabilities = tree.probabilities(
            np.full(len(classes), state), classes, unigram_counts, counts
        )
        assert probabilities.sum() == pytest.approx(1)


def test_class_distribution_is_uniform_without_training_rows(spark):
    [row] = score_documents(
        make_documents_df(spark, ["two words"]), F.lit(None)
    ).collect()
    assert row[1:] == (True, 3, 0, 0, 0.0, pytest.approx(-3 * math.log10(NUM_CLASSES)))


def test_query_beats_unigram_baseline_on_held_out_documents(spark, books):
    texts = read_texts(books["medium"])
    rows_by_id = collect_by_id(queries.language_model_scores(spark, books["medium"]))
    assert_base_metrics(
        rows_by_id, texts, {i for i in texts if zlib.crc32(b"%d" % i) % 7 != 2}
    )
    beats_baseline = [
        row.score > row.base_score for row in rows_by_id.values() if row.held_out
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
