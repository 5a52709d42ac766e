"""Subscription and plan reports: revenue, plan transitions, coverage and cost to serve."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import (
    month_number,
    month_start,
    date_to_month_number,
    utc_day,
)
from revload.functions.ordering import sort_key
from revload.functions.ratios import null_to_zero, ratio, total
from revload.operators.spans import (
    OPEN_END,
    join_covering_span,
    sum_active_spans,
    with_active_minimum,
    with_contiguous_run,
)
from revload.operators.stacking import union_all
from revload.plans.measures import (
    MRR_TYPE,
    billing_spans,
    coverage_spans,
    expand_spans_to_months,
    with_billed_months,
)


def lifetime_revenue(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return billed months, revenue earned by ``as_of`` and future revenue per subscription."""
    months = F.col("billed_months")
    amount = F.col("amount")
    elapsed = F.least(
        F.greatest(date_to_month_number(as_of) - F.col("first") + 1, F.lit(0)), months
    )
    return with_billed_months(subscriptions, as_of).select(
        "subscription_id",
        "company_id",
        month_start(F.col("first")).alias("start_month"),
        month_start(F.col("last")).alias("end_month"),
        months.alias("active_months"),
        (amount * elapsed).cast(MRR_TYPE).alias("earned_revenue"),
        (amount * (months - elapsed)).cast(MRR_TYPE).alias("future_revenue"),
    )


def transitions(subscriptions: DataFrame) -> DataFrame:
    """Aggregate plan transitions (renewals, upgrades and downgrades) by old and new plan.

    A transition occurs when a plan starts the day after one ends. If several start or end on the
    same day, only the most expensive is used, which excludes add-ons.
    """
    plan = F.struct((-F.col("monthly_amount")).alias("saving"), "plan_name")
    boundaries = F.array(
        F.struct(F.col("first").alias("day"), F.lit(True).alias("starts")),
        F.struct((F.col("last") + 1).alias("day"), F.lit(False).alias("starts")),
    )
    mrr_change = F.col("old.saving") - F.col("new.saving")
    return (
        coverage_spans(subscriptions)
        .filter(F.col("plan_name").isNotNull() & F.col("monthly_amount").isNotNull())
        .select("company_id", plan.alias("plan"), F.inline(boundaries))
        .groupBy("company_id", "day")
        .agg(
            F.min(F.when(~F.col("starts"), F.col("plan"))).alias("old"),
            F.min(F.when(F.col("starts"), F.col("plan"))).alias("new"),
        )
        .filter(mrr_change.isNotNull())
        .groupBy(
            F.col("old.plan_name").alias("from_plan"),
            F.col("new.plan_name").alias("to_plan"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(mrr_change > 0).alias("upgrades"),
            F.count_if(mrr_change < 0).alias("downgrades"),
            F.sum(mrr_change).alias("mrr_change"),
        )
    )


def coverage_periods(subscriptions: DataFrame) -> DataFrame:
    """Return each company's contiguous coverage periods and the gap in days between them."""
    return (
        with_contiguous_run(coverage_spans(subscriptions), ["company_id"])
        .groupBy("company_id", "run_first", "run_last", "gap")
        .agg(F.count_distinct("subscription_id").alias("subscriptions"))
        .select(
            "company_id",
            F.date_from_unix_date("run_first").alias("spell_start"),
            F.date_from_unix_date(F.nullif("run_last", F.lit(OPEN_END))).alias(
                "spell_end"
            ),
            "subscriptions",
            F.col("gap").cast("int").alias("gap_days"),
        )
    )


def plan_at_creation(tickets: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Enrich each ticket with its company's monthly amount and main plan on the creation date.

    Subscriptions are first flattened into one timeline per company, so a ticket joins to a single
    interval instead of fanning out across a reseller's thousands of subscriptions.
    """
    keys = ["company_id"]
    plan = F.struct(
        sort_key(-F.col("monthly_amount"), "plan_name").alias("order"), "plan_name"
    )
    spans = coverage_spans(subscriptions).withColumns(
        {"amount": null_to_zero("monthly_amount"), "main": plan}
    )
    totals = sum_active_spans(spans, keys, ["amount"])
    timeline = with_active_minimum(totals, spans, keys, "main").select(
        *totals.columns, F.col("main.plan_name").alias("main_plan")
    )
    dense_range = spans.approxQuantile("first", [0.01, 0.99], 0.005) or (0, 0)
    tickets_with_day = tickets.withColumn("day", F.unix_date(utc_day("created_at")))
    return join_covering_span(
        tickets_with_day, "day", timeline, keys, dense_range
    ).select(
        "ticket_id",
        "company_id",
        "created_at",
        null_to_zero("spans").alias("active_subscriptions"),
        null_to_zero("amount").cast(MRR_TYPE).alias("active_amount"),
        "main_plan",
    )


def cost_to_serve(fact: DataFrame, subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compare MRR with allocated support load per plan and month.

    Each company's load is allocated in proportion to what it pays for each plan. Spans are
    flattened to at most one interval per company, plan and month, then joined on company alone
    to avoid shuffling the fact table.
    """
    paid = _billing_spans_to_date(subscriptions, as_of).filter(F.col("amount") > 0)
    company_mrr = F.sum("amount").over(Window.partitionBy("company_id", "metric_month"))
    return (
        fact.join(
            sum_active_spans(paid, ["company_id", "plan_name"], ["amount"]),
            "company_id",
        )
        .filter(month_number("metric_month").between(F.col("first"), F.col("last")))
        .withColumn(
            "allocated",
            F.col("support_load_score") * ratio(F.col("amount"), company_mrr),
        )
        .groupBy("plan_name", "metric_month")
        .agg(
            F.sum("spans").alias("subscriptions"),
            F.sum("amount").cast("decimal(30,2)").alias("mrr"),
            total("allocated").alias("allocated_load"),
        )
        .withColumn("load_ratio", ratio(F.col("allocated_load"), F.col("mrr")))
    )


def prorated_revenue(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return MRR and revenue prorated by day for each plan and month through ``as_of``.

    MRR counts partial months in full, including both plans in a mid-month change. Only a
    subscription's first and last months can be partial, so only those two are adjusted.
    """
    spans = _billing_spans_to_date(subscriptions, as_of)
    start = F.col("start_date")
    month = F.col("metric_month")
    end = F.when(F.col("end_date") < start, F.date_sub(start, 1)).otherwise(
        F.col("end_date")
    )
    boundaries = F.array(
        F.struct(start.alias("day"), (F.day(start) - 1).alias("idle_days")),
        F.struct(
            end.alias("day"), F.date_diff(F.last_day(end), end).alias("idle_days")
        ),
    )
    adjustments = spans.select("plan_name", "amount", F.inline(boundaries)).select(
        "plan_name",
        F.trunc("day", "month").alias("metric_month"),
        (F.col("amount") * F.col("idle_days")).alias("idle"),
    )
    month_days = F.day(F.last_day(month))
    return (
        union_all(
            expand_spans_to_months(spans, ["plan_name"]),
            adjustments.filter(month <= as_of),
        )
        .groupBy("plan_name", month)
        .agg(
            F.sum("mrr").alias("mrr"),
            ratio(F.sum("mrr") * month_days - total("idle"), month_days).alias(
                "prorated_revenue"
            ),
        )
    )


def _billing_spans_to_date(subscriptions: DataFrame, as_of: date) -> DataFrame:
    as_of_month = F.lit(date_to_month_number(as_of))
    started_spans = billing_spans(subscriptions, as_of).filter(
        F.col("first") <= as_of_month
    )
    return started_spans.withColumn("last", F.least("last", as_of_month))
