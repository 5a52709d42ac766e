"""Corpus table readers and column expressions shared by the corpus operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. False for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def deterministic_uniform(key: str) -> Column:
    """Hash the ``key`` column to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**52)) / 2**52


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing ``key``.

    Rows are prefiltered to about ``max_rows`` to bound the input of the task applying the limit.
    """
    uniform = deterministic_uniform(key)
    return (
        df.filter(uniform < max_rows / max(df.count(), 1))
        .orderBy(uniform)
        .limit(max_rows)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst would otherwise inline it into lambdas and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def integers(start: Column, end: Column) -> Column:
    """Return ``range(start, end)`` as an array. Unlike ``sequence``, it never counts down."""
    return F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array())
