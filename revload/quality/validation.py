"""Data quality checks for each layer. Every check runs and is reported, even if others fail."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.telemetry import PRIORITIES, inspect_telemetry, is_json_object
from revload.operators.stacking import union_all
from revload.plans import gold
from revload.plans.gold import STANDARD_RULES, SpikeRules
from revload.plans.silver import CALENDAR_TABLE, Silver
from revload.quality.checks import (
    not_after,
    not_negative,
    not_null,
    not_zero,
    one_of,
    positive,
    run_checks,
    unique,
    unique_dates,
)
from revload.schemas import COMPANIES, ENTITIES, SUBSCRIPTIONS, TICKETS
from revload.sources.extracts import Feeds
from revload.sources.lakehouse import Lakehouse

LAYERS = ("sources", "silver", "gold")


def check_sources(raw: Feeds) -> DataFrame:
    """Check for duplicate or missing ids, missing or negative amounts, and invalid telemetry."""
    tickets = raw.support_tickets.withColumn(
        "telemetry", inspect_telemetry("telemetry_metadata")
    )
    return union_all(
        run_checks(
            raw.companies,
            COMPANIES.raw_table,
            id_unique=unique("company_id"),
            ids_present=not_null("company_id"),
        ),
        run_checks(
            raw.subscriptions,
            SUBSCRIPTIONS.raw_table,
            id_unique=unique("subscription_id"),
            ids_present=not_null("subscription_id", "company_id"),
            amount_not_negative=not_negative("monthly_amount")
            + not_null("monthly_amount"),
        ),
        run_checks(
            tickets,
            TICKETS.raw_table,
            id_unique=unique("ticket_id"),
            ids_present=not_null("ticket_id", "company_id"),
            telemetry_is_json=F.count_if(~is_json_object(F.col("telemetry"))),
            priority_accepted=(
                one_of("telemetry.priority", PRIORITIES)
                + not_null("telemetry.priority")
            ),
        ),
    )


def check_silver(silver: Silver, as_of: date) -> DataFrame:
    """Check for duplicate keys, zero amounts, non-positive hours, bad priorities, future months."""
    return union_all(
        run_checks(silver.companies, COMPANIES.name, key_unique=unique("company_id")),
        run_checks(
            silver.subscriptions,
            SUBSCRIPTIONS.name,
            key_unique=unique("subscription_id"),
            amount_not_zero=not_zero("monthly_amount"),
        ),
        run_checks(
            silver.support_tickets,
            TICKETS.name,
            key_unique=unique("ticket_id"),
            hours_positive=positive("resolution_time_hours"),
            priority_accepted=one_of("priority", PRIORITIES),
        ),
        run_checks(
            silver.calendar,
            CALENDAR_TABLE,
            key_unique=unique("months"),
            no_future_month=not_after("months", as_of),
        ),
    )


def check_gold(fact: DataFrame, rules: SpikeRules = STANDARD_RULES) -> DataFrame:
    """Check for violations of the company-month grain, negative measures and missing flags.

    A negative percentage is a violation only under rules that exclude declining months.
    """
    grain_check, group_by = unique_dates("company_id", "metric_month")
    checks = {
        "grain_unique": grain_check,
        "mrr_not_negative": not_negative("mrr"),
        "priority_tickets_not_negative": not_negative("priority_tickets"),
        "load_not_negative": not_negative("support_load_score"),
        "flag_present": not_null("high_priority_mom_spike_flag"),
    }
    if not rules.keep_falling_months:
        checks["pct_not_negative"] = not_negative("high_priority_mom_pct_spike")
    return run_checks(fact, gold.FACT_TABLE, group_by, **checks)


def validate_layers(
    lake: Lakehouse,
    as_of: date,
    layers: Collection[str] = LAYERS,
    raw: Feeds | None = None,
) -> DataFrame:
    """Validate stored layers. Tables are read by path to check the files, bypassing the catalog.

    Source checks use the bronze tables unless ``raw`` is provided.
    """
    reports = []
    if "sources" in layers:
        raw = raw or Feeds(
            *(lake.bronze(entity.raw_table).read_folder() for entity in ENTITIES)
        )
        reports.append(check_sources(raw))
    if "silver" in layers:
        silver = Silver(*(lake.silver(name).read_folder() for name in Silver._fields))
        reports.append(check_silver(silver, as_of))
    if "gold" in layers:
        fact = gold.fact_table(lake)
        reports.append(
            check_gold(fact.read_folder(), gold.get_spike_rules(fact.stored_state()))
        )
    return union_all(*reports)
