"""Builders for small customer test datasets. All companies, tickets and amounts are synthetic."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revload.schemas import ENTITIES, LINES_SCHEMA, USAGE_SCHEMA
from revload.sources.extracts import Feeds

JUNE = date(2026, 6, 30)
JULY = date(2026, 7, 31)

EXTRACT_SCHEMAS = {
    **{entity.raw_table: entity.schema for entity in ENTITIES},
    **{entity.lines_table: LINES_SCHEMA for entity in ENTITIES},
    **{entity.changes_table: entity.change_schema for entity in ENTITIES},
    "product_usage": USAGE_SCHEMA,
}


def parse_date(text):
    return text and date.fromisoformat(text)


def parse_timestamp(text):
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def number(value):
    return None if value is None else Decimal(str(value))


def company(company_id, name="Acme", industry="Retail", created="2025-01-01"):
    return company_id, name, parse_timestamp(created), industry


def subscription(
    subscription_id, company_id, amount, start, end=None, plan="Base", status="active"
):
    return (
        subscription_id,
        company_id,
        plan,
        number(amount),
        status,
        parse_date(start),
        parse_date(end),
    )


def ticket(ticket_id, company_id, created, hours=1, priority="Low", status="solved"):
    telemetry = json.dumps({"browser": "Wren", "os": "Slate", "priority": priority})
    return (
        ticket_id,
        company_id,
        parse_timestamp(created),
        number(hours),
        status,
        telemetry,
    )


def change(change_id, record):
    return change_id, *record, parse_timestamp("2026-07-15")


def file_lines(file_name, *lines):
    return [(file_name, line_no, text) for line_no, text in enumerate(lines, start=1)]


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def dumps(spark, companies=(), subscriptions=(), tickets=()):
    tables = zip(ENTITIES, (companies, subscriptions, tickets))
    return Feeds(*(make_df(spark, entity.schema, rows) for entity, rows in tables))


def change_feeds(spark, companies=(), subscriptions=(), tickets=()):
    tables = zip(ENTITIES, (companies, subscriptions, tickets))
    return Feeds(
        *(make_df(spark, entity.change_schema, rows) for entity, rows in tables)
    )


def write_extracts(folder, **tables):
    """Write all extract tables to the folder; omitted tables are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        pq.write_table(
            _arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def _arrow_table(schema, rows):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
