"""Gold: one row per company and calendar month with revenue, support load and a spike flag.

The fact table is dense, but it is built from sparse *activity*: the months in which a company's
revenue changes or it files tickets. Activity is pre-aggregated map-side to limit skew, so a company
with a third of all tickets still shuffles only one row per month and task. Inactive months are
gap-filled last and never shuffled. The result stays partitioned by company, and the reports'
per-company windows and aggregations reuse that partitioning.
"""

from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import MonthRange, month_number, month_start, utc_day
from revload.functions.ratios import null_to_zero, total
from revload.functions.telemetry import is_high_priority
from revload.operators.spans import boundary_deltas
from revload.plans import silver as silver_layer
from revload.plans.measures import (
    LOAD_TYPE,
    MRR_TYPE,
    SPIKE_PERCENT,
    billing_spans,
    is_spike,
    percent_change,
)
from revload.plans.silver import Silver, calendar_range
from revload.plans.upsert import merge_base_version, list_merge_folders
from revload.schemas import ENTITIES
from revload.sources.lakehouse import BucketSpec, Lakehouse, Table, TableState

FACT_TABLE = "company_monthly_metrics"
FACT_COLUMNS = (
    "company_id string, company_name string, industry string, metric_month date,"
    f" mrr {MRR_TYPE}, priority_tickets bigint, support_load_score {LOAD_TYPE},"
    " high_priority_mom_pct_spike double, high_priority_mom_spike_flag boolean"
)


@dataclass(frozen=True)
class SpikeRules:
    """Rules for counting high-priority tickets and flagging month-over-month spikes."""

    percent: int = SPIKE_PERCENT
    missing_priority_is_high: bool = False
    flag_rise_from_zero: bool = True
    keep_falling_months: bool = True


STANDARD_RULES = SpikeRules()

# Used to reconcile with figures published under the legacy rules. Dropping the months in which
# high-priority tickets decreased also drops their revenue and support load.
LEGACY_RULES = SpikeRules(
    missing_priority_is_high=True, flag_rise_from_zero=False, keep_falling_months=False
)


def build_fact(
    silver: Silver, as_of: date, rules: SpikeRules = STANDARD_RULES
) -> DataFrame:
    """Build the fact table for all silver companies over the silver calendar.

    Rows for unknown companies and tickets outside the calendar are excluded. Months without data
    are zero-filled.
    """
    return build_fact_for_months(silver, calendar_range(silver.calendar), as_of, rules)


def build_fact_for_months(
    silver: Silver,
    months: MonthRange,
    as_of: date,
    rules: SpikeRules,
    company_ids: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the fact table with ``months`` as its calendar, optionally limited to ``company_ids``.

    Spark applies the company filter before the ticket aggregation if ``company_ids`` is broadcast,
    and after it otherwise. Companies are hash-partitioned into ``num_partitions`` partitions; by
    default Spark chooses the number.
    """
    inputs = [
        silver.companies,
        _aggregate_monthly_activity(silver, months, as_of, rules),
    ]
    if company_ids is not None:
        inputs = [df.join(company_ids, "company_id", "left_semi") for df in inputs]
    return _fill_months(*inputs, months, rules, num_partitions)


def store_fact(
    lake: Lakehouse,
    as_of: date,
    rules: SpikeRules = STANDARD_RULES,
    silver: Silver | None = None,
    buckets: int | None = None,
    by_month: bool = False,
    **notes: Any,
) -> TableState:
    """Overwrite the gold table from ``silver``, which defaults to the stored silver tables.

    ``buckets`` buckets the table by company, so per-company time series reports avoid a shuffle.
    The write needs no extra shuffle either if the bucket count equals the shuffle partition count.
    Alternatively, ``by_month`` partitions the table by month. This costs one shuffle, but lets a
    refresh skip the files of all months before the earliest change.
    """
    notes |= {"as_of": as_of.isoformat(), "rules": asdict(rules)}
    if silver is None:
        notes |= silver_provenance(lake)
        silver = silver_layer.read_layer(lake)
    bucket_spec = BucketSpec("company_id", buckets) if buckets else None
    months = calendar_range(silver.calendar)
    fact = build_fact_for_months(silver, months, as_of, rules)
    partition_col = "metric_month" if by_month else None
    return fact_table(lake).overwrite(
        fact, bucket_spec, partition_col, months=asdict(months), **notes
    )


def fact_table(lake: Lakehouse) -> Table:
    return lake.gold(FACT_TABLE)


def has_all_months(fact: DataFrame) -> bool:
    """Return whether an arbitrary fact table has contiguous months with equal row counts."""
    month_counts = fact.groupBy(month_number("metric_month").alias("month")).count()
    is_contiguous = F.max("month") - F.min("month") + 1 == F.count("*")
    return (
        month_counts.agg(is_contiguous & (F.min("count") == F.max("count"))).first()[0]
        is not False
    )


def silver_provenance(lake: Lakehouse) -> dict[str, Any]:
    """Return the silver base versions and merge counts, so a later refresh can detect changes."""
    states = {
        entity.name: lake.silver(entity.name).stored_state() for entity in ENTITIES
    }
    return {
        "silver_bases": {
            name: merge_base_version(state) for name, state in states.items()
        },
        "silver_merges": {
            name: len(list_merge_folders(state)) for name, state in states.items()
        },
    }


def get_as_of_date(state: TableState) -> date:
    """Return the as-of date a stored fact table was built for."""
    return date.fromisoformat(state.notes["as_of"])


def get_spike_rules(state: TableState) -> SpikeRules:
    """Return the spike rules a stored fact table was built with."""
    return SpikeRules(**state.notes["rules"])


def get_month_range(state: TableState) -> MonthRange:
    """Return the calendar range a stored fact table was built over."""
    return MonthRange(**state.notes["months"])


def _aggregate_monthly_activity(
    silver: Silver, months: MonthRange, as_of: date, rules: SpikeRules
) -> DataFrame:
    """Aggregate the MRR delta, high-priority tickets and load by company and month number ``at``.

    Revenue that started before ``months`` is recorded as a delta in the first month of the range.
    """
    spans = (
        billing_spans(silver.subscriptions, as_of)
        .filter(F.col("last") >= months.first)
        .withColumn("first", F.greatest("first", F.lit(months.first)))
    )
    mrr_deltas = boundary_deltas(spans, ["company_id"], ["amount"]).filter(
        F.col("at") <= months.last
    )
    tickets = silver.support_tickets.filter(
        F.col("company_id").isNotNull() & months.holds_instant(F.col("created_at"))
    ).select(
        "company_id",
        month_number(utc_day("created_at")).alias("at"),
        is_high_priority("priority", rules.missing_priority_is_high).alias("is_high"),
        F.col("ticket_id").isNotNull().alias("is_ticket"),
        "resolution_time_hours",
    )
    return (
        mrr_deltas.unionByName(tickets, allowMissingColumns=True)
        .groupBy("company_id", "at")
        .agg(
            F.sum("amount").alias("step"),
            F.count_if("is_high").alias("high"),
            (F.count_if("is_ticket") + total("resolution_time_hours")).alias("load"),
        )
    )


def _fill_months(
    companies: DataFrame,
    activity: DataFrame,
    months: MonthRange,
    rules: SpikeRules,
    num_partitions: int | None,
) -> DataFrame:
    """Gap-fill :func:`_aggregate_monthly_activity` output into fact rows for the given companies.

    Each company's timeline starts with a seed row one month before the range, which supplies its
    name and industry. Timelines without a seed row belong to unknown companies and are dropped.
    """
    company_attrs = F.struct("company_name", "industry").alias("company")
    timeline = companies.select(
        "company_id", company_attrs, F.lit(months.first - 1).alias("at")
    )
    timeline = timeline.unionByName(activity, allowMissingColumns=True)
    if num_partitions:
        timeline = timeline.repartition(num_partitions, "company_id")
    company_window = Window.partitionBy("company_id").orderBy("at")
    running_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    activity_month = F.col("at")
    month = F.col("month")
    is_consecutive = F.lag("at").over(company_window) == activity_month - 1
    intervals = timeline.select(
        "company_id",
        "at",
        "high",
        "load",
        F.nth_value("company", 1).over(running_window).alias("company"),
        F.sum("step").over(running_window).alias("mrr"),
        F.when(is_consecutive, F.lag("high").over(company_window)).alias("high_before"),
        (F.lead("at", default=months.last + 1).over(company_window) - 1).alias("until"),
    ).filter(F.col("company").isNotNull())
    previous_tickets = F.when(month == activity_month, F.col("high_before")).when(
        month == activity_month + 1, F.col("high")
    )
    dense_fact = (
        intervals.withColumn("month", F.explode(F.sequence("at", "until")))
        .filter(month >= months.first)
        .select(
            "company_id",
            "company.*",
            month_start(month).alias("metric_month"),
            null_to_zero("mrr").cast(MRR_TYPE).alias("mrr"),
            null_to_zero(F.when(month == activity_month, F.col("high"))).alias(
                "priority_tickets"
            ),
            null_to_zero(F.when(month == activity_month, F.col("load")))
            .cast(LOAD_TYPE)
            .alias("support_load_score"),
            null_to_zero(previous_tickets).alias("previous_tickets"),
        )
    )
    return _with_spikes(dense_fact, rules)


def _with_spikes(df: DataFrame, rules: SpikeRules) -> DataFrame:
    current = F.col("priority_tickets")
    previous = F.col("previous_tickets")
    spike_flag = is_spike(current, previous, rules.percent)
    zero_baseline_pct = F.when(current == 0, 0.0)
    if not rules.flag_rise_from_zero:
        spike_flag = spike_flag & (previous > 0)
        zero_baseline_pct = F.lit(0.0)
    if not rules.keep_falling_months:
        df = df.filter(current >= previous)
    return df.withColumns(
        {
            "high_priority_mom_pct_spike": F.coalesce(
                percent_change(current, previous), zero_baseline_pct
            ),
            "high_priority_mom_spike_flag": spike_flag,
        }
    ).drop("previous_tickets")
