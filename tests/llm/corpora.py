"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "Hello, World! It's 2024... we'll see:  two  spaces,\ttab\r\nand a line.",
    "  leading and trailing   ",
    "ÀÉÎ İstanbul ǅ ΟΔΟΣ straße é ﬁ ́x",
    "no break   em line \u0085 next　 wide \x1c sep",
    "日本語のテキスト。😀 👩‍👩‍👧 𝒳 ꙮ",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x41> <|ENDOFTEXT|>",
    "nul\x00inside � ﻿",
    "mark ▁ and▁ ▁▁mark",
    "x" * 3_000,
    " " * 70 + "indented" + "=" * 90,
]


def make_documents_df(spark, texts, partitions=3):
    """Build a documents DataFrame, using each index in ``texts`` as the document ID."""
    return table(spark, list(enumerate(texts)), partitions=partitions)


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    digits_to_letters = str.maketrans("0123456789", "bakemizuno")
    return [
        f"q{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def ascii_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def read_rows(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def read_texts(folder):
    return {row["doc_id"]: row["text"] or "" for row in read_rows(folder, "documents")}


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{Path(folder, 'documents.parquet')}'"
        )
        return connection.sql(sql).to_arrow_table()
