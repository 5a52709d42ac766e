"""Test all text operators and stages on edge-case rows, conflicting columns and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from revload.llm import (
    jaccard_join,
    language_model,
    licences,
    mixing,
    pieces,
    pii,
    spotsigs,
    toxicity,
)
from revload.llm.corpus import get_tokenizer_path
from revload.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL, MIX_CONFIG
from revload.llm.token_counts import count_tokens
from tests.llm.corpora import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The insult and email address are synthetic. They come last to catch operators that truncate text.
LONG_TEXT_SUFFIX = (
    "you worthless idiot, mail ann@example.com. Released under the MIT License."
)
LONG_TEXT = " ".join(f"the w{n}" for n in range(120_000)) + f" {LONG_TEXT_SUFFIX}"
ROWS = [
    (1, LONG_TEXT, "en", "web", len(LONG_TEXT)),
    (2, None, None, None, None),
    (3, "", "en", "web", 0),
    (None, "a text without any id", "en", "web", 21),
    (None, None, None, None, None),
    (4, "a row that comes twice", "en", None, 22),
    (4, "a row that comes twice", "en", None, 22),
    (5, "a row that comes twice", "de", "books", -1),
]

CONFLICTING_COLUMNS = """
    block bucket category cell component_id copies count epoch fingerprint found held_out hits ids
    key licences matches n_bytes n_shingles n_tokens node parcel position predicted redacted root
    round_trip row score shard signatures size span spans taken target tile toxic used
""".split()

OPERATORS = {
    "toxicity": lambda docs: toxicity.score(
        docs,
        toxicity.fit(
            docs, docs.select("doc_id", (F.col("doc_id") == 1).alias("toxic"))
        ),
    ),
    "pieces": lambda docs: pieces.encode_and_verify(
        docs, get_tokenizer_path(PIECE_MODEL)
    ),
    "spotsigs": spotsigs.fingerprint,
    "token_counts": lambda docs: count_tokens(
        docs, get_tokenizer_path(COUNTING_TOKENIZER)
    ),
    "language_model": lambda docs: language_model.score_documents(
        docs, F.col("doc_id") > 1
    ),
    "jaccard_join": jaccard_join.near_duplicate_classes,
    "pii": lambda docs: pii.find(docs, pii.fit(docs)),
    "mixing": lambda docs: mixing.allocate_budget(docs, MIX_CONFIG),
    "licences": licences.scan,
}

# Row predicates per operator: one for the long text and one for null or empty text.
EXPECTED = {
    "toxicity": (
        lambda r: r.hits[-1].term == "idiot",
        lambda r: not r.hits and r.score < 0.3,
    ),
    "pieces": (lambda r: r.round_trip, lambda r: r.ids == [] and r.round_trip),
    "spotsigs": (lambda r: len(r.signatures) == 120_003, lambda r: r.fingerprint == ""),
    "token_counts": (
        lambda r: r.n_tokens > 800_000,
        lambda r: r.n_bytes == r.n_tokens == 0,
    ),
    "language_model": (
        lambda r: r.n_tokens == 240_011,
        lambda r: r.n_tokens == r.n_known == 1,
    ),
    "jaccard_join": (
        lambda r: r.n_shingles == 240_006,
        lambda r: r.component_id == r.doc_id,
    ),
    "pii": (
        lambda r: r.spans[0].start == LONG_TEXT.index("ann@"),
        lambda r: r.spans == [],
    ),
    "mixing": (lambda r: r.size == 240_010, lambda r: r.size == r.taken == 0),
    "licences": (
        lambda r: r.licences == ["MIT"],
        lambda r: not r.matches and not r.category,
    ),
}

EXPECTED_IDS_BY_STAGE = {
    "toxicity": [2, 3, 4, 4, 5, None, None],
    "near_duplicates": [1, 2, 3, 4, None, None],
    "pii": [1, 2, 3, 4, 4, 5, None, None],
    "mixing": [4] * 6 + [5] * 3,
    "sentencepiece": [1, 2, 3, 4, 4, 5, None, None],
}


def sorted_doc_ids(rows):
    return sorted(
        (row.doc_id for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )


def run_on_edge_case_and_empty_tables(spark, transform):
    """Return edge-case input dtypes, output dtypes and rows; check empty input keeps the schema."""

    def run(rows):
        docs = table(spark, rows, SCHEMA).withColumns(
            {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
        )
        result_df = transform(docs)
        return docs.dtypes, result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor() as pool:
        (input_dtypes, output_dtypes, rows), empty_result = pool.map(run, [ROWS, []])
    assert empty_result == (input_dtypes, output_dtypes, [])
    assert len(dict(output_dtypes)) == len(output_dtypes)
    return input_dtypes, output_dtypes, rows


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_input_row(spark, name):
    _, _, rows = run_on_edge_case_and_empty_tables(spark, OPERATORS[name])
    assert sorted_doc_ids(rows) == [1, 2, 3, 4, 4, 5, None, None]
    check_long_text, check_empty_text = EXPECTED[name]
    assert all(check_long_text(row) for row in rows if row.doc_id == 1)
    assert all(check_empty_text(row) for row in rows if row.doc_id in (2, 3))
    first, second = (row for row in rows if row.doc_id == 4)
    assert first == second


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_preserves_columns_and_returns_expected_rows(spark, books, name, stage):
    input_dtypes, output_dtypes, rows = run_on_edge_case_and_empty_tables(
        spark, lambda docs: stage(spark, docs, books["small"])
    )
    assert output_dtypes == input_dtypes or name == "sentencepiece"
    assert all(row.key == row.row == row.score == row.node == "mine" for row in rows)
    assert (
        sorted_doc_ids(row for row in rows if name != "mixing" or row.source != "web")
        == EXPECTED_IDS_BY_STAGE[name]
    )
