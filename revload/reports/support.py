"""Support reports: ticket spikes, backlog, resolution times and ticket sources."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import (
    SECONDS_PER_HOUR,
    MonthRange,
    epoch_seconds_to_date,
    month_number,
    date_to_month_number,
    utc_day,
    utc_month,
)
from revload.functions.ratios import ratio, total
from revload.functions.sketches import distinct_sketch
from revload.functions.telemetry import (
    PRIORITIES,
    UNKNOWN_PRIORITY,
    is_high_priority,
    priority_class,
)
from revload.operators.distributions import clip_log_outliers, exact_percentiles
from revload.operators.joins import frequent_values, lookup_join
from revload.plans.measures import (
    LOAD_TYPE,
    dated_tickets,
    is_spike,
    percent_change,
    support_by_month,
    support_load,
)
from revload.sources.scratch import materialize

HEAVY_HITTER_SHARE = Decimal("0.001")

# Inclusive upper bounds, in days, of the open-ticket age bands. The final band is open-ended.
AGE_BAND_LIMITS = (7, 30, 90)


def priority_spikes(tickets: DataFrame) -> DataFrame:
    """Find company-months where high-priority tickets rose by over 200 percent or from zero."""
    prior_month = (
        Window.partitionBy("company_id")
        .orderBy(month_number("ticket_month"))
        .rangeBetween(-1, -1)
    )
    current = F.col("priority_tickets")
    previous = F.col("previous_tickets")
    return (
        dated_tickets(tickets)
        .filter(is_high_priority("priority"))
        .groupBy("company_id", "ticket_month")
        .agg(F.count("*").alias("priority_tickets"))
        .select(
            "company_id",
            "ticket_month",
            F.coalesce(F.sum(current).over(prior_month), F.lit(0)).alias(
                "previous_tickets"
            ),
            current,
        )
        .filter(is_spike(current, previous))
        .withColumn("pct_change", percent_change(current, previous))
    )


def incidents(
    tickets: DataFrame, gap: timedelta = timedelta(hours=24), least_tickets: int = 3
) -> DataFrame:
    """Sessionize each company's tickets into incidents.

    An incident has consecutive rows at most ``gap`` apart and at least ``least_tickets`` distinct
    tickets. Rows are grouped into time bins of width ``gap``, so a company's rows in one bin share
    a session. Window functions then run over the bins rather than individual tickets.
    """
    gap_micros = gap // timedelta(microseconds=1)
    ts = F.unix_micros("created_at")
    binned = dated_tickets(tickets).withColumn(
        "slot", ts - F.pmod(ts, F.lit(max(gap_micros, 1)))
    )
    company_window = Window.partitionBy("company_id").orderBy("slot")
    session_window = Window.partitionBy("company_id", "burst")
    session_bins = materialize(
        binned.groupBy("company_id", "slot")
        .agg(
            F.min(ts).alias("first"),
            F.max(ts).alias("last"),
            F.count("*").alias("rows"),
        )
        .withColumn(
            "opens", F.col("first") - F.lag("last").over(company_window) > gap_micros
        )
        .withColumn("burst", F.count_if("opens").over(company_window))
        .withColumn("rows", F.sum("rows").over(session_window))
        .filter(F.col("rows") >= least_tickets)
        .select("company_id", "slot", "burst")
    )
    return (
        lookup_join(binned, session_bins, ["company_id", "slot"], "inner")
        .groupBy("company_id", "burst")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count_distinct("ticket_id").alias("distinct_tickets"),
            F.count("*").alias("tickets"),
            F.count_if(is_high_priority("priority")).alias("priority_tickets"),
            support_load().alias("support_load"),
        )
        .filter(F.col("distinct_tickets") >= least_tickets)
        .drop("burst")
    )


def platform_load(tickets: DataFrame) -> DataFrame:
    """Aggregate support load over a browser and OS cube; ``level`` identifies the grouping set."""
    level = F.lit(["both", "browser", "os", "total"])[F.grouping_id().cast("int")]
    measures = {
        "tickets": F.sum("tickets"),
        "priority_tickets": F.sum("priority_tickets"),
        "companies": F.count_distinct("company_id"),
        "support_load": (F.sum("tickets") + total("hours")).cast(LOAD_TYPE),
        "mean_hours": ratio(F.sum("hours"), F.sum("timed_tickets")),
    }
    return (
        tickets.groupBy("browser", "os", "company_id")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_high_priority("priority")).alias("priority_tickets"),
            F.count("resolution_time_hours").alias("timed_tickets"),
            F.sum("resolution_time_hours").alias("hours"),
        )
        .cube("browser", "os")
        .agg(
            level.alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("level", "browser", "os", *measures)
    )


def decompose_load_growth(
    tickets: DataFrame, companies: DataFrame, as_of: date
) -> DataFrame:
    """Decompose each industry's year-over-year load change into three additive components.

    The components are the number of companies filing tickets, tickets per company and effort per
    ticket. All three are null for an industry with no tickets in the prior year.
    """
    end = date_to_month_number(as_of)
    created_at = F.col("created_at")
    is_recent = F.col("recent")
    year_over_year = (
        tickets.filter(MonthRange(end - 23, end).holds_instant(created_at))
        .groupBy(
            "company_id",
            MonthRange(end - 11, end).holds_instant(created_at).alias("recent"),
        )
        .agg(F.count("*").alias("tickets"), support_load().alias("load"))
        .join(companies, "company_id")
        .groupBy("industry")
        .agg(
            total("load", ~is_recent).alias("prior_load"),
            total("load", is_recent).alias("support_load"),
            ratio(F.count_if(is_recent), F.count_if(~is_recent)).alias(
                "company_factor"
            ),
            ratio(total("tickets", is_recent), total("tickets", ~is_recent)).alias(
                "ticket_factor"
            ),
        )
    )
    prior_load = F.col("prior_load")
    current_load = F.col("support_load")
    load_at_prior_frequency = prior_load * F.col("company_factor")
    load_at_prior_effort = prior_load * F.col("ticket_factor")
    return year_over_year.select(
        "industry",
        prior_load,
        current_load,
        (load_at_prior_frequency - prior_load).alias("from_companies"),
        (load_at_prior_effort - load_at_prior_frequency).alias("from_frequency"),
        (current_load - load_at_prior_effort).alias("from_effort"),
    )


def resolution_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum resolution hours per month and priority class."""
    solved = _filter_positive_resolution_time(tickets).filter(
        F.col("created_at").isNotNull()
    )
    return exact_percentiles(
        solved.withColumn("ticket_month", utc_month("created_at")),
        ["ticket_month", "priority_class"],
        "resolution_time_hours",
        {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100},
    ).withColumnRenamed("rows", "tickets")


def resolution_outliers(tickets: DataFrame) -> DataFrame:
    """Return resolution time bounds, outlier counts and outlier hours per priority class."""
    classes = [*PRIORITIES, UNKNOWN_PRIORITY]
    clipped = clip_log_outliers(
        _filter_positive_resolution_time(tickets),
        "priority_class",
        classes,
        "resolution_time_hours",
    )
    return clipped.select(
        "priority_class",
        F.col("rows").alias("tickets"),
        "outliers",
        F.col("low").alias("low_hours"),
        F.col("high").alias("high_hours"),
        F.col("outlier_sum").cast("decimal(20,2)").alias("outlier_hours"),
    )


def open_ticket_ages(
    tickets: DataFrame, companies: DataFrame, as_of: date
) -> DataFrame:
    """Count open tickets per industry and age band, excluding stale rows of solved tickets."""
    status = F.lower("status")
    open_tickets = (
        tickets.withColumn("age", F.date_diff(F.lit(as_of), utc_day("created_at")))
        .filter((status == "open") & (F.col("age") >= 0))
        .select("ticket_id", "company_id", "created_at", "age")
    )
    stale_ids = materialize(
        tickets.groupBy("ticket_id")
        .agg(
            (F.bool_or(status == "open") & F.bool_or(status == "solved")).alias(
                "is_stale"
            )
        )
        .filter(F.col("is_stale") & F.col("ticket_id").isNotNull())
        .select("ticket_id")
    )
    return (
        lookup_join(open_tickets, stale_ids, ["ticket_id"], "left_anti")
        .distinct()
        .groupBy("company_id", _age_band(F.col("age")).alias("age_band"))
        .agg(F.count("*").alias("open_tickets"), F.max("age").alias("oldest_days"))
        .join(companies, "company_id")
        .groupBy("industry", "age_band")
        .agg(
            F.sum("open_tickets").alias("open_tickets"),
            F.count("*").alias("companies"),
            F.max("oldest_days").alias("oldest_days"),
        )
    )


def daily_backlog(tickets: DataFrame, as_of: date) -> DataFrame:
    """Return opened, closed and backlog counts per priority class for each day with activity.

    Close time is creation time plus resolution hours, with negative hours treated as zero.
    """
    hours = F.col("resolution_time_hours")
    opened_at = F.unix_seconds("created_at")
    duration = (F.when(hours < 0, 0).otherwise(hours) * SECONDS_PER_HOUR).cast("long")
    dates = F.array(
        epoch_seconds_to_date(opened_at), epoch_seconds_to_date(opened_at + duration)
    )
    backlog = F.sum(F.col("opened") - F.col("closed"))
    return (
        tickets.withColumn("priority_class", priority_class("priority"))
        .select("priority_class", F.posexplode(dates).alias("closes", "backlog_date"))
        .filter(F.col("backlog_date") <= as_of)
        .groupBy("priority_class", "backlog_date")
        .agg(
            F.sum(1 - F.col("closes")).alias("opened"), F.sum("closes").alias("closed")
        )
        .withColumn(
            "backlog",
            backlog.over(Window.partitionBy("priority_class").orderBy("backlog_date")),
        )
    )


def ticketing_companies(tickets: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate distinct companies filing tickets per industry, by month and trailing 12 months.

    The trailing estimate merges monthly HLL sketches to avoid processing each ticket twelve times.
    """
    year = (
        Window.partitionBy("industry")
        .orderBy(month_number("ticket_month"))
        .rangeBetween(-11, 0)
    )
    return (
        support_by_month(tickets)
        .join(companies, "company_id")
        .groupBy("industry", "ticket_month")
        .agg(
            F.sum("tickets").alias("tickets"),
            distinct_sketch("company_id").alias("sketch"),
        )
        .withColumns(
            {
                "companies_month": F.hll_sketch_estimate("sketch"),
                "companies_12m": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(year)
                ),
            }
        )
        .drop("sketch")
    )


def heavy_hitter_companies(
    tickets: DataFrame, share: Decimal = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the companies that account for at least ``share`` of all tickets.

    Each task pre-aggregates its tickets before the shuffle, so no single task processes every
    company or input split. The counts are exact.
    """
    company_tickets = tickets.filter(F.col("company_id").isNotNull())
    heavy_hitters = frequent_values(company_tickets, "company_id", share)
    return heavy_hitters.toDF("company_id", "estimated_tickets", "total_tickets")


def _filter_positive_resolution_time(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("resolution_time_hours") > 0).withColumn(
        "priority_class", priority_class("priority")
    )


def _age_band(age: Column) -> Column:
    starts = [0, *(limit + 1 for limit in AGE_BAND_LIMITS)]
    bands = [
        F.when(age <= end, f"{start}-{end}")
        for start, end in zip(starts, AGE_BAND_LIMITS)
    ]
    return F.coalesce(*bands, F.lit(f"{starts[-1]}+"))
