"""Tests for fuzzy lexicon matching, context weighting and toxicity model accuracy.

The insults here are synthetic test data and target no one.
"""

import random
import zlib
from functools import cache

import pyarrow as pa
import pytest

from revload.llm import queries, toxicity
from revload.llm.levenshtein import LexiconAutomaton, Pattern
from revload.llm.lexicon import ADDRESSED, MENTIONED, QUOTED, Lexicon
from revload.llm.words import Alphabet, code_points
from tests.llm.corpora import (
    collect_by_id,
    random_words,
    make_documents_df,
    read_rows,
    table,
)


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if min(len(a), len(b)) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def find_lexicon_hits(text):
    return Lexicon().hits(pa.array(["an idiot before", text]))[1]["hits"].as_py()


@pytest.mark.parametrize("fixed", [0, 1, 2])
def test_automaton_matches_reference_edit_distance(fixed):
    rng = random.Random(1)

    def random_word(min_length):
        return "".join(rng.choices("abcé", k=rng.randint(min_length, 7)))

    patterns = [
        Pattern(random_word(2), rng.randrange(3), rng.random() < 0.2) for _ in range(40)
    ]
    words = [random_word(1) for _ in range(600)] + ["abxc", "zabc"]
    alphabet = Alphabet([pattern.spelling for pattern in patterns], {})
    automaton = LexiconAutomaton(patterns, alphabet, exact_prefix=fixed)
    matches = dict(
        automaton.search(alphabet.words(*code_points(pa.array([" ".join(words)]))))
    )
    for n, text in enumerate(words):
        expected = {}
        for pattern_index, (spelling, max_edits, is_stem) in enumerate(patterns):
            edits = distance(text[fixed:], spelling[fixed:])
            if is_stem and text.startswith(spelling):
                expected[pattern_index] = 0
            elif (
                not is_stem and text[:fixed] == spelling[:fixed] and edits <= max_edits
            ):
                expected[pattern_index] = edits
        assert matches.get(n, {}) == expected


@pytest.mark.parametrize(
    ("word", "term", "edits"),
    [
        ("MORON", "moron", 0),
        ("1d10t", "idiot", 0),
        ("tr@$h", "trash", 0),
        ("stup*d", "stupid", 1),
        ("idoit", "idiot", 1),
        ("pathetc", "pathetic", 1),
        ("wortheles", "worthless", 2),
    ],
)
def test_matches_misspelled_terms(word, term, edits):
    [hit] = find_lexicon_hits(f"😀 so {word}!")
    assert (hit["start"], hit["end"], hit["term"], hit["edits"]) == (
        5,
        5 + len(word),
        term,
        edits,
    )


@pytest.mark.parametrize(
    ("word", "term", "edits"),
    [
        ("stuuuupiiiid", "stupid", 0),
        ("worthlesssssss", "worthless", 0),
        ("mooooorom", "moron", 1),
        ("s c u m", "scum", 0),
        ("I.D.1.O.T", "idiot", 0),
        ("p-a-t-h-e-t-c", "pathetic", 1),
        ("s\u200bc\u00adu\u2060m", "scum", 0),
        ("\u0441l\u03bfwn", "clown", 0),
    ],
)
def test_obfuscation_does_not_increase_edit_distance(word, term, edits):
    [hit] = find_lexicon_hits(f"what a {word}, you")
    assert (hit["start"], hit["end"], hit["term"], hit["edits"]) == (
        7,
        7 + len(word),
        term,
        edits,
    )
    assert hit["context"] == ADDRESSED


# These misspellings are synthetic test data.
@pytest.mark.parametrize(
    ("word", "term"),
    [
        ("!diot", "idiot"),
        ("ldiot", "idiot"),
        ("tsupid", "stupid"),
        ("vorthless", "worthless"),
        ("1oser", "loser"),
        ("xmoron", "moron"),
    ],
)
def test_first_letter_edit_lowers_hit_weight(word, term):
    [hit], [baseline_hit] = find_lexicon_hits(f"so {word}"), find_lexicon_hits(
        "so 1doit"
    )
    assert (hit["term"], hit["edits"]) == (term, 1)
    assert 0 < hit["weight"] < baseline_hit["weight"]


def test_drops_abuse_with_only_first_letter_edits(spark):
    # The abusive text is synthetic test data.
    docs_df = make_documents_df(
        spark, ["you tsupid, vorthless ldiot", "you pitch closer toward the shore"]
    )
    assert sorted(collect_by_id(toxicity.drop_toxic(docs_df))) == [1]


def test_obfuscated_matches_do_not_span_documents():
    texts = ["s c", " u m", "scumm", "mm", "", "a b c d e", "s" * 10**6, "s " * 10**5]
    assert not any(
        result["hits"] for result in Lexicon().hits(pa.array(texts)).to_pylist()
    )


def test_ignores_common_words_with_similar_spelling():
    assert find_lexicon_hits("a closer, lower crash had blown the scam; boron") == []


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("what a moron", 1.0),
        ("you are a moron", ADDRESSED),
        ('"fine" moron "day"', 1.0),
        ('the post read "you are a moron" and was removed', QUOTED),
        ("« quel moron »", QUOTED),
        ("> you moron\nplease be civil", QUOTED),
        ("they called him a moron", MENTIONED),
        ("you are not a moron", MENTIONED),
        ("it's the moron that's late", 1.0),
    ],
)
def test_context_window_determines_hit_score(text, context):
    assert [hit["context"] for hit in find_lexicon_hits(text)] == [context]


def test_drops_direct_abuse_but_keeps_quoted_abuse(spark):
    abuse = "you stupld, worthles 1diot"
    docs_df = make_documents_df(
        spark, [abuse, f'The report quotes him: "{abuse}".', "a fine day", "", None]
    )
    assert [row.predicted for row in toxicity.score(docs_df).collect()] == [
        1,
        0,
        0,
        0,
        0,
    ]
    assert sorted(collect_by_id(toxicity.drop_toxic(docs_df))) == [1, 2, 3, 4]


def test_fit_learns_terms_from_labels_and_ignores_duplicates(spark):
    rng = random.Random(2)

    def make_text(*extra_words):
        words = [*random_words(rng, 40, vocabulary=300), *extra_words]
        return " ".join(rng.sample(words, len(words)))

    toxic_texts = [make_text("zorgling", "zorgling") for _ in range(40)] + [
        make_text("zorgling", "teapot")
    ] * 50
    texts = toxic_texts + [
        make_text("zorkling") if n < 9 else make_text() for n in range(400)
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    labels += [(None, 1), (100, None), (0, 1)]
    model = toxicity.fit(
        make_documents_df(spark, texts), table(spark, labels, "doc_id long, toxic int")
    )
    assert {term.spelling for term in model.lexicon.terms[len(Lexicon().terms) :]} == {
        "zorgling"
    }
    unseen_texts = [
        make_text(word, word, word)
        for word in ("zorgling", "zorglinng", "zorkling", "teapot")
    ]
    scored = toxicity.score(make_documents_df(spark, unseen_texts), model).collect()
    assert [row.predicted for row in scored] == [1, 1, 0, 0]


def test_toxicity_scores_meet_recall_and_precision_on_held_out_labels(spark, books):
    scores_by_id = collect_by_id(queries.toxicity_scores(spark, books["large"]))
    for doc_id, row in scores_by_id.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_rows(books["large"], "labels")
        if scores_by_id[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in labels if scores_by_id[row["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= 0.85 * len(toxic_ids)
    assert len(toxic_ids & flagged_ids) >= 0.9 * len(flagged_ids)
