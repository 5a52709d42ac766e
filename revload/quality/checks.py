"""Checks as aggregates that count violations, so all checks of a table share one scan.

Nulls pass all value checks; use :func:`not_null` to reject them.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import month_number
from revload.functions.ratios import null_to_zero, total


def unique(*columns: str) -> Column:
    """Count duplicate rows beyond the first per key, plus rows with a null key column."""
    return F.count("*") - F.count_distinct(*columns)


def unique_dates(key: str, date_column: str) -> tuple[Column, list[Column]]:
    """Return a :func:`unique` check on a key and date, and the grouping columns it requires.

    Each group covers one key and day of month across 64 months, encoded as a bitmap. A monthly
    table therefore shuffles only one or two rows per key instead of all its rows.
    """
    month = F.when(F.col(key).isNotNull(), month_number(date_column))
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), month.bitwiseAND(63)
    )
    group_by = [F.col(key), F.day(date_column), F.shiftright(month, 6)]
    return F.count("*") - null_to_zero(F.bit_count(F.bit_or(month_bit))), group_by


def not_null(*columns: str) -> Column:
    return F.count_if(reduce(or_, [F.col(column).isNull() for column in columns]))


def not_negative(column: str) -> Column:
    return F.count_if(F.col(column) < 0)


def not_zero(column: str) -> Column:
    return F.count_if(F.col(column) == 0)


def positive(column: str) -> Column:
    return F.count_if(F.col(column) <= 0)


def one_of(column: str, accepted_values: Iterable[str]) -> Column:
    return F.count_if(~F.col(column).isin(*accepted_values))


def not_after(column: str, max_date: date) -> Column:
    return F.count_if(F.col(column) > max_date)


def run_checks(
    rows: DataFrame, table_name: str, group_by: Sequence[Column] = (), **checks: Column
) -> DataFrame:
    """Return one row per named check with its row count, violation count and pass/fail result.

    If ``group_by`` is given, violations are counted per group and then summed.
    """
    counts = {"rows_checked": F.count("*"), **checks}
    per_group = rows.groupBy(*group_by).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    totals = per_group.agg(*[total(name).alias(name) for name in counts])
    return totals.unpivot(
        "rows_checked", list(checks), "check_name", "violations"
    ).select(
        F.lit(table_name).alias("table_name"),
        "check_name",
        "rows_checked",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def explode_issues(**conditions: Column) -> Column:
    """Explode each row once per matching condition, with the condition's name as ``issue``."""
    issues = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.explode(F.array_compact(issues)).alias("issue")
