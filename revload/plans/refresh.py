"""Incremental month-end refresh of the gold fact table from change feeds, and its restatements.

A month up to the previous as-of date is *closed* if the old and new calendars both contain it and
the preceding month. Closed rows are copied unless a backdated change affects them, in which case
only that company is *restated*. Other months are rebuilt for all companies, using only those
months' tickets. Feed size only determines whether the restated companies are broadcast. If the
table is partitioned by month, unaffected closed months are neither read nor written.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import MonthRange, date_to_month_number
from revload.functions.ratios import total
from revload.operators.joins import fits_broadcast
from revload.operators.stacking import union_all
from revload.plans import gold
from revload.plans import silver as silver_layer
from revload.plans.silver import (
    CALENDAR_TABLE,
    UNLIMITED,
    CalendarLimits,
    Silver,
    build_calendar,
    calendar_range,
)
from revload.plans.upsert import apply_feed, merge_feed, months_affected_by_merges
from revload.schemas import ENTITIES
from revload.sources.extracts import Feeds
from revload.sources.lakehouse import Lakehouse, Table, TableState
from revload.sources.scratch import materialize

log = logging.getLogger(__name__)

COMPANY_MONTHS_PER_TASK = 500_000

_EMPTY_MONTH_RANGE = MonthRange(0, -1)


@dataclass(frozen=True)
class FactInputs:
    """Fact table inputs. ``silver`` returns tables with at least the given months' tickets."""

    silver: Callable[[MonthRange], Silver]
    months: MonthRange
    as_of: date
    rules: gold.SpikeRules = gold.STANDARD_RULES
    tasks: int | None = None

    def closed_since(self, months: MonthRange, as_of: date) -> MonthRange:
        """Return the closed months relative to a build with the given calendar and as-of date.

        In these months, the two builds can differ only because of data changes.
        """
        first = max(self.months.first, months.first) + (
            self.months.first != months.first
        )
        last = min(
            self.months.last, months.last, date_to_month_number(min(self.as_of, as_of))
        )
        return MonthRange(first, last) or _EMPTY_MONTH_RANGE

    def build(
        self, target_months: MonthRange, only: DataFrame | None = None
    ) -> DataFrame:
        """Build ``target_months``, with a one-month lookback for the month-over-month change."""
        first = max(target_months.first - 1, self.months.first)
        input_months = (
            MonthRange(first, target_months.last)
            if target_months
            else _EMPTY_MONTH_RANGE
        )
        silver = self.silver(input_months)
        fact = gold.build_fact_for_months(
            silver, input_months, self.as_of, self.rules, only, self.tasks
        )
        return fact.filter(target_months.holds_month(F.col("metric_month")))

    def build_outside(
        self, closed_months: MonthRange, end_month: int
    ) -> list[DataFrame]:
        """Build all companies' rows for months outside ``closed_months``, through ``end_month``."""
        last = min(self.months.last, end_month)
        before = MonthRange(self.months.first, min(closed_months.first - 1, last))
        after = MonthRange(max(closed_months.last + 1, self.months.first), last)
        return [self.build(months) for months in (before, after) if months]


def refresh(lake: Lakehouse, changes: Feeds, as_of: date) -> TableState:
    """Merge the feeds into silver, rebuild the calendar and update the fact table to ``as_of``.

    Every step starts from stored state, so an interrupted refresh is safe to rerun.
    """
    for entity, feed in zip(ENTITIES, changes):
        merge_feed(lake, entity, feed)
    silver_layer.write_calendar(lake, as_of, silver_layer.read_calendar_limits(lake))
    return update_fact(lake, as_of)


def update_fact(lake: Lakehouse, as_of: date) -> TableState:
    """Update the fact table to match a full rebuild from silver, using its stored spike rules."""
    table = gold.fact_table(lake)
    state = table.stored_state()
    months = calendar_range(lake.silver(CALENDAR_TABLE).read_folder())
    new = FactInputs(
        partial(_read_silver, lake), months, as_of, gold.get_spike_rules(state)
    )
    notes = dict(
        gold.silver_provenance(lake), as_of=as_of.isoformat(), months=asdict(new.months)
    )
    if state.notes | notes == state.notes:
        return state

    closed_months, affected = _find_changes_since_build(lake, state, new)
    log.info(
        "%s keeps %d closed months",
        table.name,
        closed_months.last - closed_months.first + 1,
    )
    month = F.col("metric_month")
    rebuilt_dfs = new.build_outside(closed_months, new.months.last)
    restated_months, company_ids = _get_restatement_scope(affected, closed_months)
    existing_df = (
        table.read_months(_numbers(restated_months))
        if state.monthly_by
        else table.read_folder()
    )
    unchanged_df = existing_df.filter(closed_months.holds_month(month))
    if restated_months:
        rebuilt_dfs.append(new.build(restated_months, company_ids))
        is_restated = (
            F.col("company_id") == F.col("restated")
        ) & restated_months.holds_month(month)
        unchanged_df = unchanged_df.join(
            company_ids.toDF("restated"), is_restated, "left_anti"
        )
    if not state.monthly_by:
        return table.rewrite(state, union_all(unchanged_df, *rebuilt_dfs), **notes)
    months_to_rewrite = (
        _numbers(gold.get_month_range(state)) - _numbers(closed_months)
    ) | _numbers(restated_months)
    return table.rewrite_months(
        state, months_to_rewrite, union_all(unchanged_df, *rebuilt_dfs), **notes
    )


def plan_refresh(
    silver: Silver,
    changes: Feeds,
    as_of: date,
    rules: gold.SpikeRules = gold.STANDARD_RULES,
    limits: CalendarLimits = UNLIMITED,
) -> tuple[FactInputs, DataFrame]:
    """Return the fact inputs and affected months for these feeds, without writing any tables."""
    tables, affected_dfs = zip(*map(apply_feed, silver, changes, ENTITIES))
    merged = Silver(
        *tables, build_calendar(Feeds(*tables).subscriptions, as_of, limits)
    )
    return FactInputs(
        lambda _: merged, calendar_range(merged.calendar), as_of, rules
    ), union_all(*affected_dfs)


def feed_restatements(
    silver: Silver, changes: Feeds, reported_as_of: date, as_of: date
) -> DataFrame:
    """Return the :func:`restatements` caused by applying the feeds to these silver tables.

    The old and new fact tables are built only for affected companies and for non-closed months.
    """
    old = FactInputs(lambda _: silver, calendar_range(silver.calendar), reported_as_of)
    new, affected = plan_refresh(silver, changes, as_of)
    closed_months = new.closed_since(old.months, old.as_of)
    end_month = date_to_month_number(reported_as_of)
    scope = _get_restatement_scope(materialize(affected), closed_months)
    num_tasks = _estimate_comparison_tasks(
        new, old.months, closed_months, end_month, *scope
    )
    versions = (replace(inputs, tasks=num_tasks) for inputs in (old, new))
    facts = (
        union_all(inputs.build(*scope), *inputs.build_outside(closed_months, end_month))
        for inputs in versions
    )
    return restatements(*facts, reported_as_of)


def stored_restatements(lake: Lakehouse, changes: Feeds, as_of: date) -> DataFrame:
    """Return the :func:`restatements` that :func:`refresh` would make to the stored fact table."""
    table = gold.fact_table(lake)
    state = table.stored_state()
    limits = silver_layer.read_calendar_limits(lake)
    new, affected_by_feeds = plan_refresh(
        silver_layer.read_layer(lake),
        changes,
        as_of,
        gold.get_spike_rules(state),
        limits,
    )
    closed_months, affected_by_merges = _find_changes_since_build(lake, state, new)
    restated_months, company_ids = _get_restatement_scope(
        materialize(union_all(affected_by_feeds, affected_by_merges)), closed_months
    )
    fact = table.read()
    month = F.col("metric_month")
    reported_as_of = gold.get_as_of_date(state)
    end_month = date_to_month_number(reported_as_of)
    num_tasks = _estimate_comparison_tasks(
        new,
        gold.get_month_range(state),
        closed_months,
        end_month,
        restated_months,
        company_ids,
    )
    new = replace(new, tasks=num_tasks)
    reported = union_all(
        fact.filter(restated_months.holds_month(month)).join(
            company_ids, "company_id", "left_semi"
        ),
        fact.filter(~closed_months.holds_month(month)),
    ).repartition(num_tasks, "company_id")
    open_month_dfs = new.build_outside(closed_months, end_month)
    return restatements(
        reported,
        union_all(new.build(restated_months, company_ids), *open_month_dfs),
        reported_as_of,
    )


def restatements(
    reported: DataFrame, refreshed: DataFrame, reported_as_of: date
) -> DataFrame:
    """Return previously reported company-months whose measures or spike flag changed on refresh.

    A row missing from either side is treated as zeros, so all-zero rows can be filtered out first.
    """
    measures = {
        "mrr_change": ("mrr", "decimal(21,2)"),
        "priority_tickets_change": ("priority_tickets", "bigint"),
        "load_change": ("support_load_score", "decimal(24,2)"),
    }
    combined = reported.withColumn("is_new", F.lit(False)).unionByName(
        refreshed.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    spike_flag = F.col("high_priority_mom_spike_flag")
    changes = [
        total(F.when(is_new, F.col(measure)).otherwise(-F.col(measure)))
        .cast(data_type)
        .alias(name)
        for name, (measure, data_type) in measures.items()
    ]
    return (
        combined.filter(F.col("metric_month") <= reported_as_of)
        .filter(_any_nonzero([measure for measure, _ in measures.values()]))
        .groupBy("company_id", "metric_month")
        .agg(
            *changes,
            F.bool_or(spike_flag & ~is_new).alias("old_flag"),
            F.bool_or(spike_flag & is_new).alias("new_flag"),
        )
        .filter(_any_nonzero(list(measures)) | (F.col("old_flag") != F.col("new_flag")))
    )


def _numbers(months: MonthRange) -> set[int]:
    return set(range(months.first, months.last + 1))


def _read_silver(lake: Lakehouse, months: MonthRange) -> Silver:
    def read_table(table: Table) -> DataFrame:
        if table.stored_state().monthly_by:
            return table.read_months(_numbers(months))
        return table.read_folder()

    return Silver(*(read_table(lake.silver(name)) for name in Silver._fields))


def _find_changes_since_build(
    lake: Lakehouse, fact_state: TableState, new: FactInputs
) -> tuple[MonthRange, DataFrame]:
    """The stored fact's closed months, and the months that merges have touched since it was built.

    No month is closed if silver has been written to in any other way.
    """
    merge_counts = fact_state.notes.get("silver_merges", {})
    affected = union_all(
        *(
            months_affected_by_merges(lake, entity, merge_counts.get(entity.name, 0))
            for entity in ENTITIES
        )
    )
    if (
        fact_state.notes.get("silver_bases")
        != gold.silver_provenance(lake)["silver_bases"]
    ):
        return _EMPTY_MONTH_RANGE, affected
    return (
        new.closed_since(
            gold.get_month_range(fact_state), gold.get_as_of_date(fact_state)
        ),
        affected,
    )


def _get_restatement_scope(
    affected: DataFrame, closed_months: MonthRange
) -> tuple[MonthRange, DataFrame]:
    """The closed months that changes reach back to, and the companies of those changes."""
    backdated = affected.filter(
        F.col("company_id").isNotNull() & (F.col("since") <= closed_months.last)
    )
    company_ids = backdated.select("company_id")
    earliest_month, can_broadcast = backdated.agg(
        F.min("since"), fits_broadcast(company_ids)
    ).first()
    if earliest_month is None:
        return _EMPTY_MONTH_RANGE, company_ids
    restated_months = MonthRange(
        max(earliest_month, closed_months.first), closed_months.last
    )
    return restated_months, F.broadcast(company_ids) if can_broadcast else company_ids


def _estimate_comparison_tasks(
    new: FactInputs,
    reported_months: MonthRange,
    closed_months: MonthRange,
    end_month: int,
    restated_months: MonthRange,
    company_ids: DataFrame,
) -> int:
    """Estimate the tasks needed for each to compare at most about ``COMPANY_MONTHS_PER_TASK``.

    Each task holds its company-months in memory. Spark would size partitions by shuffle bytes,
    which reflect only the sparse activity before gap-filling.
    """
    company_count = company_ids.agg(F.approx_count_distinct("company_id")).first()[0]
    company_months = company_count * len(_numbers(restated_months))
    open_months = (_numbers(reported_months) | _numbers(new.months)) - _numbers(
        closed_months
    )
    if open_month_count := sum(month <= end_month for month in open_months):
        company_months += (
            new.silver(_EMPTY_MONTH_RANGE).companies.count() * open_month_count
        )
    parallelism = company_ids.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(company_months / COMPANY_MONTHS_PER_TASK))


def _any_nonzero(columns: list[str]) -> Column:
    return reduce(or_, [F.col(name) != 0 for name in columns])
