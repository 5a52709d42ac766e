"""Read-only access, by name, to catalog tables maintained outside this project."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revload.schemas import ENTITIES
from revload.sources.extracts import Feeds
from revload.sources.lakehouse import MissingTableError


def read_raw(spark: SparkSession, table_names: Sequence[str]) -> Feeds:
    """Read the raw company, subscription and ticket tables, named in that order."""
    table_entities = zip(table_names, ENTITIES, strict=True)
    return Feeds(
        *(read_table(spark, name, entity.schema) for name, entity in table_entities)
    )


def read_table(spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
    """Read a table, selecting and casting its columns to match ``schema``.

    Raises ``MissingTableError`` identifying the missing table or columns.
    """
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"the catalog has no table {name}")
    df = spark.table(name)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in schema.fieldNames() if column not in table_columns
    ]:
        raise MissingTableError(f"{name} lacks the columns {', '.join(missing)}")
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))
