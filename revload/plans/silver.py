"""Silver: the company and month dimensions, the subscription history and the parsed tickets."""

from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import (
    MonthRange,
    month_number,
    month_start,
    date_to_month_number,
    utc_midnight,
    utc_month,
)
from revload.functions.ordering import sort_key
from revload.functions.telemetry import parse_telemetry
from revload.operators.ranking import first_per_key
from revload.schemas import COMPANIES, SUBSCRIPTIONS, TICKETS
from revload.sources.extracts import Feeds
from revload.sources.lakehouse import Lakehouse, TableState

CALENDAR_TABLE = "calendar"


class Silver(NamedTuple):
    """The four silver tables in build order. Field names match the table names."""

    companies: DataFrame
    subscriptions: DataFrame
    support_tickets: DataFrame
    calendar: DataFrame


@dataclass(frozen=True)
class CalendarLimits:
    """The calendar's start month and the maximum number of months past the as-of month.

    The fact table has one row per company and month, so a single placeholder such as an end date
    in 9999 would multiply its size. ``first_month`` may also precede the first subscription, to
    include tickets from prospects.
    """

    first_month: date | None = None
    months_ahead: int | None = None


UNLIMITED = CalendarLimits()


def clean_companies(raw: DataFrame) -> DataFrame:
    """Keep the latest created row per non-null company id; break ties by name, then industry."""
    ordering = sort_key(-F.unix_micros("created_at"), "company_name", "industry")
    with_id = raw.select(*COMPANIES.columns).filter(F.col("company_id").isNotNull())
    return first_per_key(with_id, ["company_id"], ordering)


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Select the business columns. Duplicates and bad values are kept for validation to report."""
    return raw.select(*SUBSCRIPTIONS.columns)


def clean_tickets(raw: DataFrame, *carried: str) -> DataFrame:
    """Replace the raw telemetry with browser, os and priority columns, and add ``metric_month``.

    Supports batch and streaming input. ``carried`` names pass-through columns to append.
    """
    base_columns = [name for name in TICKETS.columns if name != "telemetry_metadata"]
    return raw.withColumn("telemetry", parse_telemetry("telemetry_metadata")).select(
        *base_columns,
        "telemetry.*",
        utc_midnight(utc_month("created_at")).alias("metric_month"),
        *carried,
    )


def build_calendar(
    subscriptions: DataFrame, as_of: date, limits: CalendarLimits = UNLIMITED
) -> DataFrame:
    """Generate all months from the earliest start to the latest end (``as_of`` if open-ended)."""
    first = month_number(F.min("start_date"))
    last = month_number(F.max(F.coalesce("end_date", F.lit(as_of))))
    if limits.first_month is not None:
        first = F.lit(date_to_month_number(limits.first_month))
    if limits.months_ahead is not None:
        last = F.least(last, F.lit(date_to_month_number(as_of) + limits.months_ahead))
    return (
        subscriptions.agg(first.alias("first"), last.alias("last"))
        .filter(F.col("first") <= F.col("last"))
        .select(F.explode(F.sequence("first", "last")).alias("number"))
        .select(month_start(F.col("number")).alias("months"))
        .withColumn("year", F.year("months"))
    )


def calendar_range(calendar: DataFrame) -> MonthRange:
    """Return the calendar's bounds, so the fact table can generate its months without a join."""
    bounds = month_number(F.min("months")), month_number(F.max("months"))
    first, last = calendar.coalesce(1).agg(*bounds).first()
    return MonthRange(0, -1) if first is None else MonthRange(first, last)


def derive_layer(bronze: Feeds, as_of: date) -> Silver:
    """Build the silver DataFrames from bronze without writing them."""
    return Silver(
        clean_companies(bronze.companies),
        clean_subscriptions(bronze.subscriptions),
        clean_tickets(bronze.support_tickets),
        build_calendar(bronze.subscriptions, as_of),
    )


def write_table(
    lake: Lakehouse,
    name: str,
    bronze: Feeds,
    as_of: date,
    limits: CalendarLimits = UNLIMITED,
    **notes: Any,
) -> TableState:
    """Overwrite one silver table. Subscriptions must be written before the calendar."""
    if name == CALENDAR_TABLE:
        return write_calendar(lake, as_of, limits, **notes)
    clean = {
        COMPANIES.name: clean_companies,
        SUBSCRIPTIONS.name: clean_subscriptions,
        TICKETS.name: clean_tickets,
    }[name]
    return overwrite(lake, name, clean(getattr(bronze, name)), **notes)


def overwrite(lake: Lakehouse, name: str, rows: DataFrame, **notes: Any) -> TableState:
    """Write a silver table. Tickets are partitioned by month to limit merge and refresh I/O."""
    monthly_by = "metric_month" if name == TICKETS.name else None
    return lake.silver(name).overwrite(rows, monthly_by=monthly_by, **notes)


def write_calendar(
    lake: Lakehouse, as_of: date, limits: CalendarLimits = UNLIMITED, **notes: Any
) -> TableState:
    """Overwrite the calendar from the stored subscriptions."""
    calendar = build_calendar(lake.silver(SUBSCRIPTIONS.name).read(), as_of, limits)
    notes["first_month"] = limits.first_month and limits.first_month.isoformat()
    return lake.silver(CALENDAR_TABLE).overwrite(
        calendar, months_ahead=limits.months_ahead, **notes
    )


def read_calendar_limits(lake: Lakehouse) -> CalendarLimits:
    """Read the stored calendar's limits so that a refresh can reuse them."""
    notes = lake.silver(CALENDAR_TABLE).stored_state().notes
    first_month = notes.get("first_month")
    return CalendarLimits(
        first_month and date.fromisoformat(first_month), notes.get("months_ahead")
    )


def write_layer(
    lake: Lakehouse, bronze: Feeds, as_of: date, limits: CalendarLimits = UNLIMITED
) -> dict[str, int]:
    """Overwrite the four silver tables and return their row counts."""
    return {
        name: write_table(lake, name, bronze, as_of, limits).rows
        for name in Silver._fields
    }


def read_layer(lake: Lakehouse) -> Silver:
    return Silver(*(lake.silver(name).read() for name in Silver._fields))
