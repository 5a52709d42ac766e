"""Test token counts against the reference tokenizer libraries."""

import json
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revload.llm import queries
from revload.llm.corpus import get_tokenizer_path
from revload.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_texts
from tests.results import get_physical_plan, collect_sorted_rows


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def make_random_texts():
    rng = random.Random(4)
    parts = [*"aAsé1 .,'!<|\n\r\t  ́▁語", " ", "the", "'ll", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1_500)]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_are_exact_with_small_lookup_table_and_cache(spark, name):
    texts = EDGE_CASE_TEXTS + make_random_texts()
    path = get_tokenizer_path(name)
    counts_df = count_tokens(
        make_documents_df(spark, texts),
        path,
        table_size=9,
        sample_size=99,
        cache_size=9,
    )
    byte_counts = [len((text or "").encode()) for text in texts]
    expected = list(
        zip(range(len(texts)), byte_counts, reference_token_counts(path, texts))
    )
    assert collect_sorted_rows(counts_df.drop("text")) == expected
    assert "Exchange" not in get_physical_plan(counts_df)


def test_unknown_pre_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_TEXTS), str(path)
    ).select("doc_id", "n_tokens")
    assert collect_sorted_rows(counts_df) == list(
        enumerate(reference_token_counts(str(path), EDGE_CASE_TEXTS))
    )


def test_query_counts_tokens_for_every_document(spark, books):
    texts = read_texts(books["small"])
    counts = reference_token_counts(
        get_tokenizer_path("word_bpe_49k.json"), texts.values()
    )
    expected = [
        (i, len(text.encode()), n, n > 2048)
        for (i, text), n in zip(texts.items(), counts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, books["small"])) == sorted(
        expected
    )
