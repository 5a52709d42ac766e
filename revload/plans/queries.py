"""Named queries that run the layer jobs on a folder of extracts.

Queries that write tables use a scratch lakehouse and return the data read back from it. The CLI
runs the same jobs against a persistent lakehouse.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revload.functions.dates import first_of_month
from revload.operators.stacking import literal_rows, union_all
from revload.plans import (
    bronze,
    engagement,
    gold,
    history,
    measures,
    purge,
    rebuild,
    refresh,
    silver,
    star,
    upsert,
)
from revload.plans.dumps import (
    load_companies,
    load_silver,
    load_subscriptions,
    load_tickets,
)
from revload.plans.gold import LEGACY_RULES, STANDARD_RULES, SpikeRules
from revload.schemas import COMPANIES, SUBSCRIPTIONS, TICKETS, Entity
from revload.sources import extracts
from revload.sources.extracts import CHANGES_DATE, DUMP_DATE
from revload.sources.lakehouse import Lakehouse


def bronze_ingest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed company CSV files, tagging each record with its source file."""
    return _ingest(spark, data_dir, COMPANIES)


def bronze_ingest_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed subscription CSV files, tagging each record with its source file."""
    return _ingest(spark, data_dir, SUBSCRIPTIONS)


def bronze_ingest_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed ticket CSV files, tagging each record with its source file."""
    return _ingest(spark, data_dir, TICKETS)


def run_bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three CSV feeds and return row, loaded file and rejected file counts per table."""
    loads = bronze.load_layer(
        Lakehouse.scratch(spark), extracts.read_all_lines(spark, data_dir)
    )
    return literal_rows(
        spark,
        [
            (name, load.rows_loaded, load.files_loaded, load.files_refused)
            for name, load in loads.items()
        ],
        "table_name string, rows_loaded bigint, files_loaded bigint, files_refused bigint",
    )


def ticket_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket files line by line and return the quarantined lines with their reasons."""
    lines = extracts.read_lines(spark, data_dir, TICKETS)
    return bronze.salvage_lines(
        Lakehouse.scratch(spark), TICKETS, lines
    ).quarantine.read()


def bronze_append_ticket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load about half the ticket files, then all twice; return per-file stats."""
    lake = Lakehouse.scratch(spark)
    lines = extracts.read_lines(spark, data_dir, TICKETS)
    first_batch = lines.filter(F.xxhash64("source_file") < 0)
    for batch in (first_batch, lines, lines):
        bronze.append_new_files(lake, TICKETS, batch)
    return (
        lake.bronze(TICKETS.raw_table)
        .read()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_stored"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def silver_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension, deterministically deduplicated by id."""
    return _publish_silver(COMPANIES.name, load_companies(spark, data_dir))


def silver_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the subscription history, without lineage columns."""
    return _publish_silver(SUBSCRIPTIONS.name, load_subscriptions(spark, data_dir))


def silver_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticket with its month and the browser, OS and priority from its telemetry."""
    return _publish_silver(TICKETS.name, load_tickets(spark, data_dir))


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month dimension, from the earliest subscription start to the latest end."""
    calendar = silver.build_calendar(load_subscriptions(spark, data_dir), DUMP_DATE)
    return _publish_silver(silver.CALENDAR_TABLE, calendar)


def run_silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four silver tables and return their row counts."""
    dumps = extracts.read_all_dumps(spark, data_dir)
    rows = silver.write_layer(Lakehouse.scratch(spark), dumps, DUMP_DATE)
    return literal_rows(
        spark, list(rows.items()), "table_name string, rows_loaded bigint"
    )


def company_mrr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR per company for every month covered by one of its subscriptions."""
    return measures.mrr_by_month(load_subscriptions(spark, data_dir), DUMP_DATE)


def company_support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and high-priority ticket counts and support load per company and month."""
    return measures.support_by_month(load_tickets(spark, data_dir))


def gold_company_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: revenue, support load and spike flag for every company and month."""
    return _publish_fact(spark, data_dir, STANDARD_RULES)


def gold_metrics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table built with the legacy rules.

    A missing priority counts as high, increases from zero are not flagged, and months in which
    high-priority tickets decreased are dropped.
    """
    return _publish_fact(spark, data_dir, LEGACY_RULES)


def star_schema_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and roll up its measures by industry, year and quarter."""
    lake = Lakehouse.scratch(spark)
    tables = load_silver(spark, data_dir)
    star.publish_star(lake, tables, gold.build_fact(tables, DUMP_DATE))
    return star.industry_rollup(star.read_star(lake))


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate all three layers from the CSV files, and return the fact table."""
    lake = Lakehouse.scratch(spark)
    rebuild.rebuild_all(lake, extracts.read_all_lines(spark, data_dir), DUMP_DATE)
    return gold.fact_table(lake).read()


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, renamed and reclassified companies and return the company dimension."""
    return _upsert(load_companies(spark, data_dir), data_dir, COMPANIES)


def upsert_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, ended and repriced subscriptions and return the subscription history."""
    return _upsert(load_subscriptions(spark, data_dir), data_dir, SUBSCRIPTIONS)


def upsert_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert opened, resolved, escalated and moved tickets and return the silver tickets."""
    return _upsert(load_tickets(spark, data_dir), data_dir, TICKETS)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name and industry history with validity dates (SCD Type 2)."""
    changes = extracts.read_changes(spark, data_dir, COMPANIES)
    return history.build_company_history(load_companies(spark, data_dir), changes)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the dumps, apply the change feeds and return the fact table."""
    lake = Lakehouse.scratch(spark)
    silver.write_layer(lake, extracts.read_all_dumps(spark, data_dir), DUMP_DATE)
    gold.store_fact(lake, DUMP_DATE)
    refresh.refresh(lake, extracts.read_all_changes(spark, data_dir), CHANGES_DATE)
    return gold.fact_table(lake).read()


def gold_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported company-months that the change feeds restate, with their deltas."""
    changes = extracts.read_all_changes(spark, data_dir)
    return refresh.feed_restatements(
        load_silver(spark, data_dir), changes, DUMP_DATE, CHANGES_DATE
    )


def republish_to_fixed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold at two month ends and report what external readers see after each."""
    lake = Lakehouse.scratch(spark)
    dumps = extracts.read_all_dumps(spark, data_dir)
    month_ends = (first_of_month(DUMP_DATE) - timedelta(days=1), DUMP_DATE)
    return union_all(*(rebuild.republish(lake, dumps, as_of) for as_of in month_ends))


def gold_company_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product usage, revenue and support load for each company-month with activity."""
    lake = Lakehouse.scratch(spark)
    tables = load_silver(spark, data_dir)
    fact = gold.build_fact(tables, DUMP_DATE)
    usage = extracts.read_usage(spark, data_dir)
    engagement.write_engagement(lake, tables, fact, usage, DUMP_DATE)
    return lake.gold(engagement.ENGAGEMENT_TABLE).read()


def purge_inactive_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge companies inactive for two years; return erased and retained row counts per table."""
    lake = Lakehouse.scratch(spark)
    silver.write_layer(lake, extracts.read_all_dumps(spark, data_dir), DUMP_DATE)
    gold.store_fact(lake, DUMP_DATE)
    return purge.purge(
        lake, first_of_month(DUMP_DATE, 1 - purge.RETENTION_MONTHS)
    ).summary


def _ingest(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lines = extracts.read_lines(spark, data_dir, entity)
    load = bronze.load_files(Lakehouse.scratch(spark), entity, lines)
    return load.table.read().drop("ingestion_timestamp")


def _publish_silver(name: str, rows: DataFrame) -> DataFrame:
    lake = Lakehouse.scratch(rows.sparkSession)
    silver.overwrite(lake, name, rows)
    return lake.silver(name).read()


def _publish_fact(spark: SparkSession, data_dir: str, rules: SpikeRules) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    gold.store_fact(lake, DUMP_DATE, rules, load_silver(spark, data_dir))
    return gold.fact_table(lake).read()


def _upsert(start: DataFrame, data_dir: str, entity: Entity) -> DataFrame:
    lake = Lakehouse.scratch(start.sparkSession)
    silver.overwrite(lake, entity.name, start)
    upsert.merge_feed(lake, entity, extracts.read_changes(lake.spark, data_dir, entity))
    return lake.silver(entity.name).read()
