"""Definitions of the three business entities and the source schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A business entity with its silver table name, source tables and schema."""

    name: str
    lines_table: str
    changes_table: str
    schema: StructType

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def change_schema(self) -> StructType:
        """The CDC schema: the record's full after-image plus its log position and timestamp."""
        return StructType(
            [
                StructField("change_id", LongType()),
                *self.schema.fields,
                StructField("changed_at", TimestampType()),
            ]
        )


COMPANIES = Entity(
    name="companies",
    lines_table="companies_csv",
    changes_table="company_updates",
    schema=_schema(
        company_id=StringType(),
        company_name=StringType(),
        created_at=TimestampType(),
        industry=StringType(),
    ),
)

SUBSCRIPTIONS = Entity(
    name="subscriptions",
    lines_table="subscriptions_csv",
    changes_table="subscription_updates",
    schema=_schema(
        subscription_id=StringType(),
        company_id=StringType(),
        plan_name=StringType(),
        monthly_amount=DecimalType(10, 2),
        status=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    ),
)

TICKETS = Entity(
    name="support_tickets",
    lines_table="tickets_csv",
    changes_table="ticket_updates",
    schema=_schema(
        ticket_id=StringType(),
        company_id=StringType(),
        created_at=TimestampType(),
        resolution_time_hours=DecimalType(10, 2),
        status=StringType(),
        telemetry_metadata=StringType(),
    ),
)

ENTITIES = (COMPANIES, SUBSCRIPTIONS, TICKETS)

USAGE_SCHEMA = _schema(
    usage_id=LongType(),
    company_id=StringType(),
    workspace_id=LongType(),
    usage_month=DateType(),
    seats=IntegerType(),
    active_seats=IntegerType(),
    logins=IntegerType(),
)

LINES_SCHEMA = _schema(
    source_file=StringType(), line_no=LongType(), line_text=StringType()
)
