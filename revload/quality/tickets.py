"""Audits of the help-desk dump used to calculate support load and spikes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import utc_day, utc_month
from revload.functions.telemetry import (
    PRIORITIES,
    inspect_telemetry,
    is_json_object,
    parse_telemetry,
    extract_priority,
)
from revload.quality.checks import explode_issues


def status_conflicts(tickets: DataFrame, as_of: date) -> DataFrame:
    """Return one row for each status, hours or creation time inconsistency in a ticket row.

    The load score uses the hours as reported, so these rows may overstate or understate it.
    """
    status = F.lower("status")
    hours = F.col("resolution_time_hours")
    issue = explode_issues(
        solved_without_hours=(status == "solved") & hours.isNull(),
        open_with_hours=(status == "open") & hours.isNotNull(),
        unknown_status=status.isNull() | ~status.isin("open", "solved"),
        hours_not_positive=hours <= 0,
        undated=F.col("created_at").isNull(),
        filed_in_future=utc_day("created_at") > as_of,
    )
    return tickets.select(
        "ticket_id", "company_id", issue, "status", "created_at", hours
    )


def summarize_telemetry_quality(raw_tickets: DataFrame) -> DataFrame:
    """Return the monthly count and share of tickets in each telemetry quality category."""
    payload = F.col("telemetry_metadata")
    priority = F.col("telemetry.priority")
    category = (
        F.when(payload.isNull() | (payload == ""), "missing")
        .when(~is_json_object(F.col("telemetry")), "malformed")
        .when(priority.isNull(), "no_priority")
        .when(~priority.isin(*PRIORITIES), "bad_priority")
        .otherwise("ok")
    )
    monthly_total = F.sum("tickets").over(Window.partitionBy("ticket_month"))
    return (
        raw_tickets.withColumn("telemetry", inspect_telemetry(payload))
        .groupBy(
            utc_month("created_at").alias("ticket_month"), category.alias("verdict")
        )
        .agg(F.count("*").alias("tickets"))
        .withColumn("share", F.col("tickets") / monthly_total)
    )


def recover_priorities(raw_tickets: DataFrame) -> DataFrame:
    """Return tickets with no valid parsed priority, with the one extracted from raw telemetry."""
    # A generator stops Catalyst from duplicating the JSON parsing in the filter.
    parsed_priority = F.explode(
        F.array(parse_telemetry("telemetry_metadata")["priority"])
    )
    return (
        raw_tickets.withColumn("parsed_priority", parsed_priority)
        .filter(~F.coalesce("parsed_priority", F.lit("")).isin(*PRIORITIES))
        .select(
            "ticket_id",
            "company_id",
            "parsed_priority",
            extract_priority("telemetry_metadata").alias("recovered_priority"),
        )
    )
