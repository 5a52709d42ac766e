"""Helpers for unioning the results of multiple tables, variants or steps."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union like :func:`union_all`, adding each DataFrame's label in a leading ``label_col``."""
    return union_all(
        *[
            df.select(F.lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ]
    )


def literal_rows(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from rows of strings and numbers.

    Unlike ``createDataFrame``, this does not start Python workers.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(schema.fieldNames(), row)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
