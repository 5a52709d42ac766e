"""Sort keys for selecting the top row per group using ``min`` with map-side aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_key(*columns: Column | str) -> Column:
    """Build a struct that sorts by the given columns, each ascending with nulls last.

    Negate a numeric column to sort it descending. Strings sort by code point.
    """
    fields = []
    for position, column in enumerate(columns):
        column = F.col(column) if isinstance(column, str) else column
        fields += [
            column.isNull().alias(f"missing_{position}"),
            column.alias(f"term_{position}"),
        ]
    return F.struct(*fields)
