"""Strict CSV parsing that reports errors per line instead of failing the whole job.

Input is one row per line (``source_file``, ``line_no``, ``line_text``), so even a single large file
is parsed in parallel. Fields are comma-separated and may be double-quoted, with embedded quotes
escaped by doubling. A trailing carriage return and empty lines are ignored. Numbers may have an
exponent, and are rounded to their column's scale, with ties rounded away from zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, TimestampType

from revload.schemas import Entity

# Accepted formats. Spark's casts alone would also accept padding and partial dates.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_NUMBER_PATTERN = r"[+-]?(?=\.?\d)\d*+(\.\d*+)?([eE][+-]?\d{1,4})?"

_FIELD_AND_COMMA_PATTERN = r'(?>"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+),'

# A line with this many fields makes Spark's parser fail the job, regardless of the parse mode.
_PARSER_MAX_COLUMNS = 20_480

_FAULT_NAMES = {
    "created_at": "bad_timestamp",
    "start_date": "bad_date",
    "end_date": "bad_date",
    "monthly_amount": "bad_amount",
    "resolution_time_hours": "bad_hours",
}


def is_blank() -> Column:
    return F.col("line_text").isin("", "\r")


def is_header(entity: Entity) -> Column:
    """Check whether this is line 1 and exactly matches the entity's column names, in order."""
    header = ",".join(entity.columns)
    return (F.col("line_no") == 1) & F.col("line_text").isin(header, header + "\r")


def is_record() -> Column:
    return (F.col("line_no") != 1) & ~is_blank()


def parse_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's typed columns and ``fault``, the line's first parse error, if any."""
    fields = F.from_csv(
        _parsable_text(len(entity.columns)),
        ", ".join(f"{name} string" for name in [*entity.columns, "unsplit"]),
        {"escape": '"', "columnNameOfCorruptRecord": "unsplit"},
    )
    # A generator prevents Catalyst from inlining from_csv into every filter on its fields.
    parsed_df = lines.withColumn("fields", F.explode(F.array(fields)))

    typed_columns = {}
    fault = F.when(F.col("fields.unsplit").isNotNull(), "field_count")
    for field in entity.schema:
        raw_value = F.col("fields")[field.name]
        typed_columns[field.name] = _try_cast_field(raw_value, field.dataType)
        if field.dataType != StringType():
            cast_failed = raw_value.isNotNull() & F.col(field.name).isNull()
            fault = fault.when(cast_failed, _FAULT_NAMES[field.name])
    return (
        parsed_df.withColumns(typed_columns).withColumn("fault", fault).drop("fields")
    )


def audit_files(lines: DataFrame, entity: Entity) -> DataFrame:
    """Report each file's header validity, total and malformed record counts, and first bad line."""
    is_malformed = is_record() & F.col("fault").isNotNull()
    return (
        parse_lines(lines, entity)
        .select(
            "source_file",
            is_header(entity).alias("is_header"),
            is_record().alias("is_record"),
            F.when(is_malformed, F.col("line_no")).alias("bad_line"),
        )
        .groupBy("source_file")
        .agg(
            F.bool_or("is_header").alias("header_ok"),
            F.count_if("is_record").alias("records"),
            F.count("bad_line").alias("bad_records"),
            F.min("bad_line").alias("first_bad_line"),
        )
        .withColumn("loadable", F.col("header_ok") & (F.col("bad_records") == 0))
    )


def _parsable_text(num_columns: int) -> Column:
    """Strip the trailing CR, and replace oversized lines with extra fields by a malformed stub."""
    text = F.col("line_text")
    content = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    is_oversized = F.octet_length(text) >= _PARSER_MAX_COLUMNS - 1
    has_extra_fields = content.rlike(
        rf"\A(?:{_FIELD_AND_COMMA_PATTERN}){{{num_columns}}}"
    )
    return F.when(is_oversized & has_extra_fields, "," * num_columns).otherwise(content)


def _try_cast_field(raw_value: Column, data_type: DataType) -> Column:
    """Cast a raw field to ``data_type``, returning null if it is invalid."""

    def match_or_null(pattern: str) -> Column:
        return F.when(raw_value.rlike(rf"\A{pattern}\z"), raw_value)

    if isinstance(data_type, TimestampType):
        return F.concat(match_or_null(_TIMESTAMP_PATTERN), F.lit("Z")).try_cast(
            data_type
        )
    if isinstance(data_type, DateType):
        return match_or_null(_DATE_PATTERN).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return match_or_null(_NUMBER_PATTERN).try_cast(data_type)
    return raw_value
