"""Named queries that validate and audit a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from revload.plans import gold, silver
from revload.plans.dumps import load_companies, load_fact, load_silver
from revload.plans.gold import LEGACY_RULES
from revload.quality import (
    feeds,
    keys,
    profile,
    reconciliation,
    repair,
    subscriptions,
    tickets,
    validation,
)
from revload.schemas import COMPANIES, SUBSCRIPTIONS, TICKETS
from revload.sources.extracts import (
    DUMP_DATE,
    read_all_changes,
    read_all_dumps,
    read_all_lines,
    read_dump,
)
from revload.sources.lakehouse import Lakehouse


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three dumps for duplicate or missing ids and invalid amounts or telemetry."""
    return validation.check_sources(read_all_dumps(spark, data_dir))


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four silver tables, as stored, for duplicate keys and implausible values."""
    lake = Lakehouse.scratch(spark)
    silver.write_layer(lake, read_all_dumps(spark, data_dir), DUMP_DATE)
    return validation.validate_layers(lake, DUMP_DATE, ["silver"])


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the grain, measure signs and flags of the stored fact table under legacy rules."""
    lake = Lakehouse.scratch(spark)
    gold.store_fact(lake, DUMP_DATE, LEGACY_RULES, load_silver(spark, data_dir))
    return validation.validate_layers(lake, DUMP_DATE, ["gold"])


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed CSV file would load and where it first fails."""
    return profile.audit_landing(read_all_lines(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every source column."""
    return profile.profile_columns(read_all_dumps(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each dump, whether exact duplicates or conflicting versions."""
    return keys.find_duplicate_ids(read_all_dumps(spark, data_dir))


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids missing from the CRM, with their associated revenue and hours."""
    return keys.find_orphan_references(read_all_dumps(spark, data_dir))


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids into customers by transitively matching their names."""
    return keys.find_duplicate_accounts(read_dump(spark, data_dir, COMPANIES))


def dq_industry_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find industry labels that are case or whitespace variants of a more frequent label."""
    return keys.find_industry_label_variants(load_companies(spark, data_dir))


def dq_subscription_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions whose status and dates are inconsistent."""
    return subscriptions.find_status_conflicts(
        read_dump(spark, data_dir, SUBSCRIPTIONS), DUMP_DATE
    )


def dq_subscription_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping subscriptions for the same company and plan."""
    return subscriptions.find_overlaps(read_dump(spark, data_dir, SUBSCRIPTIONS))


def dq_ticket_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose status, resolution hours and creation time are inconsistent."""
    return tickets.status_conflicts(read_dump(spark, data_dir, TICKETS), DUMP_DATE)


def dq_telemetry_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of tickets with missing, malformed or incomplete telemetry."""
    return tickets.summarize_telemetry_quality(read_dump(spark, data_dir, TICKETS))


def telemetry_priority_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover priorities from telemetry that the JSON parser cannot handle."""
    return tickets.recover_priorities(read_dump(spark, data_dir, TICKETS))


def dq_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered rows and new, backdated and out-of-order records per change feed."""
    return feeds.summarize_feeds(
        read_all_dumps(spark, data_dir), read_all_changes(spark, data_dir), DUMP_DATE
    )


def dq_repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue and support load attributable to duplicate source rows."""
    fact = load_fact(spark, data_dir)
    return reconciliation.duplicate_row_impact(
        read_all_dumps(spark, data_dir), fact, DUMP_DATE
    )


def dq_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify subscription and ticket rows by outcome and reconcile them with the fact totals."""
    tables = load_silver(spark, data_dir)
    return reconciliation.reconcile(
        tables, gold.build_fact(tables, DUMP_DATE), DUMP_DATE
    )


def repaired_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table after deduplicating by id and normalizing ids, labels and priorities."""
    return gold.build_fact(
        repair.build_repaired_layer(read_all_dumps(spark, data_dir), DUMP_DATE),
        DUMP_DATE,
    )
