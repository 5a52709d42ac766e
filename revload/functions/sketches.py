"""Fixed-size, mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers take at most 16 KiB and give a standard error of 0.8 percent.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few input types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
