"""Registry of the reports, audits, models and streaming jobs that run on a stored lakehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from revload.functions.ratios import TOXIC_THRESHOLD, UNIT_COST
from revload.models import churn, hours, priority, projections, segments, tiers
from revload.plans import bronze, engagement, gold, history, measures, silver, star
from revload.plans.silver import Silver
from revload.quality import feeds, keys, profile, reconciliation, repair
from revload.quality import subscriptions as subscription_audits
from revload.quality import tickets as ticket_audits
from revload.reports import accounts, industries, retention, subscriptions, support
from revload.schemas import COMPANIES, SUBSCRIPTIONS, TICKETS
from revload.sources import catalog
from revload.sources.extracts import Feeds, read_all_changes, read_all_dumps
from revload.sources.lakehouse import Lakehouse, MissingTableError, UnsuitableTableError
from revload.streaming import tickets as ticket_streams
from revload.streaming.revenue import MonthlyRevenue


@dataclass(frozen=True)
class JobContext:
    """Job parameters and lazy accessors for the lakehouse tables.

    The bronze layer can be overridden by ``dumps``, a directory of typed full dumps, or by
    ``raw_tables``, three catalog tables. The catalog table ``fact_table`` overrides the stored
    fact table. ``change_feeds`` is a directory of change feeds.
    """

    lake: Lakehouse
    dumps: str | None = None
    given_as_of: date | None = None
    threshold: Decimal = TOXIC_THRESHOLD
    unit_cost: Decimal = UNIT_COST
    change_feeds: str | None = None
    raw_tables: Sequence[str] | None = None
    fact_table: str | None = None

    @property
    def as_of(self) -> date:
        """The explicit as-of date, falling back to that of the stored fact table."""
        return self.given_as_of or gold.get_as_of_date(
            gold.fact_table(self.lake).stored_state()
        )

    @property
    def raw(self) -> Feeds:
        if self.raw_tables:
            return catalog.read_raw(self.lake.spark, self.raw_tables)
        if self.dumps:
            return read_all_dumps(self.lake.spark, self.dumps)
        return bronze.read_layer(self.lake)

    @property
    def changes(self) -> Feeds:
        if not self.change_feeds:
            raise MissingTableError("no folder of change feeds is given")
        return read_all_changes(self.lake.spark, self.change_feeds)

    @property
    def silver(self) -> Silver:
        return silver.read_layer(self.lake)

    @property
    def companies(self) -> DataFrame:
        return self.lake.silver(COMPANIES.name).read()

    @property
    def subscriptions(self) -> DataFrame:
        return self.lake.silver(SUBSCRIPTIONS.name).read()

    @property
    def tickets(self) -> DataFrame:
        return self.lake.silver(TICKETS.name).read()

    @property
    def use(self) -> DataFrame | None:
        """The engagement fact table, or None if it has not been built."""
        table = self.lake.gold(engagement.ENGAGEMENT_TABLE)
        return table.read() if table.state() else None

    @property
    def any_fact(self) -> DataFrame:
        """The fact table with no completeness check, for reports that treat rows independently."""
        if self.fact_table:
            return catalog.read_table(
                self.lake.spark, self.fact_table, gold.FACT_COLUMNS
            )
        return gold.fact_table(self.lake).read()

    @property
    def fact(self) -> DataFrame:
        """The fact table. Raises ``UnsuitableTableError`` unless it covers every company-month."""
        fact_df = self.any_fact
        if self.fact_table:
            is_complete = gold.has_all_months(fact_df)
        else:
            is_complete = gold.get_spike_rules(
                gold.fact_table(self.lake).stored_state()
            ).keep_falling_months
        if not is_complete:
            raise UnsuitableTableError(
                "the fact lacks months, as it does by --legacy-rules, and this job needs them all;"
                " only toxic_score and most_expensive_industries can read such a fact"
            )
        return fact_df


class ModelSpec(NamedTuple):
    """A model's training and scoring functions, and the input table they share."""

    train: Callable[[Lakehouse, DataFrame, date], DataFrame]
    score: Callable[[Lakehouse, DataFrame, date], DataFrame]
    table: Callable[[JobContext], DataFrame]


class StreamSpec(NamedTuple):
    """A streaming job's input schema, writer factory and output table reader."""

    schema: StructType
    job: Callable[[JobContext, DataFrame], DataStreamWriter]
    result: Callable[[JobContext], DataFrame]


MODELS = {
    churn.NAME: ModelSpec(churn.train, churn.score, lambda ctx: ctx.fact),
    segments.NAME: ModelSpec(segments.train, segments.score, lambda ctx: ctx.fact),
    priority.NAME: ModelSpec(priority.train, priority.score, lambda ctx: ctx.tickets),
    hours.NAME: ModelSpec(hours.train, hours.score, lambda ctx: ctx.tickets),
}

STREAMS = {
    "silver_tickets": StreamSpec(
        TICKETS.schema,
        lambda ctx, stream: ticket_streams.keep_silver_tickets(ctx.lake, stream),
        lambda ctx: ctx.tickets,
    ),
    "support_metrics": StreamSpec(
        TICKETS.schema,
        lambda ctx, stream: ticket_streams.keep_support_metrics(ctx.lake, stream),
        lambda ctx: ticket_streams.support_metrics_table(ctx.lake).read(),
    ),
    "spike_alerts": StreamSpec(
        TICKETS.schema,
        lambda ctx, stream: ticket_streams.keep_spike_alerts(ctx.lake, stream),
        lambda ctx: ticket_streams.spike_alerts(ctx.lake).read(),
    ),
    "toxic_alerts": StreamSpec(
        TICKETS.schema,
        lambda ctx, stream: ticket_streams.keep_toxic_alerts(
            ctx.lake, stream, ctx.companies, ctx.subscriptions, ctx.as_of, ctx.threshold
        ),
        lambda ctx: ticket_streams.toxic_alerts_table(ctx.lake).read(),
    ),
    "ticket_states": StreamSpec(
        TICKETS.change_schema,
        lambda ctx, stream: ticket_streams.keep_ticket_states(ctx.lake, stream),
        lambda ctx: ticket_streams.ticket_states_table(ctx.lake).read(),
    ),
    "current_mrr": StreamSpec(
        SUBSCRIPTIONS.change_schema,
        lambda ctx, stream: MonthlyRevenue(ctx.lake, ctx.as_of).keep_current(
            ctx.subscriptions, stream
        ),
        lambda ctx: MonthlyRevenue(ctx.lake, ctx.as_of).totals.read(),
    ),
}

REPORTS: dict[str, Callable[[JobContext], DataFrame]] = {
    # Accounts
    "toxic_score": lambda ctx: accounts.toxic_scores(ctx.any_fact),
    "toxic_streaks": lambda ctx: accounts.toxic_runs(
        ctx.fact, ctx.as_of, ctx.threshold
    ),
    "rolling_toxic_accounts": lambda ctx: accounts.rolling_toxicity(
        ctx.fact, ctx.as_of, ctx.threshold
    ),
    "most_expensive_companies": lambda ctx: accounts.most_expensive(ctx.fact),
    "unpaid_support": lambda ctx: accounts.unpaid_load(ctx.fact, ctx.as_of),
    "support_load_concentration": lambda ctx: accounts.load_concentration(
        ctx.fact, ctx.as_of
    ),
    "toxic_threshold_sweep": lambda ctx: accounts.threshold_sweep(ctx.fact, ctx.as_of),
    "expiring_accounts": lambda ctx: accounts.expiring(
        ctx.fact, ctx.subscriptions, ctx.as_of, threshold=ctx.threshold
    ),
    "customer_group_toxicity": lambda ctx: accounts.group_toxicity(
        ctx.fact,
        keys.find_duplicate_accounts(ctx.raw.companies),
        ctx.as_of,
        ctx.threshold,
    ),
    "company_history": lambda ctx: history.build_company_history(
        silver.clean_companies(ctx.raw.companies), ctx.changes.companies
    ),
    "support_tier_recommendation": lambda ctx: tiers.recommend(
        ctx.fact,
        churn.score(ctx.lake, ctx.fact, ctx.as_of),
        ctx.as_of,
        ctx.threshold,
        ctx.use,
    ),
    # Industries
    "most_expensive_industries": lambda ctx: industries.most_expensive(ctx.any_fact),
    "industry_ratio_by_basis": lambda ctx: industries.ratio_by_basis(
        ctx.silver, ctx.as_of
    ),
    "toxic_segments": lambda ctx: industries.toxic_years(
        ctx.fact, ctx.threshold, ctx.unit_cost
    ),
    "growth_divergence": lambda ctx: industries.monthly_divergence(ctx.fact),
    "industry_sustainability_scorecard": lambda ctx: industries.scorecard(
        ctx.fact, ctx.as_of, ctx.threshold
    ),
    "industry_heaviest_account": lambda ctx: industries.highest_load_account(
        ctx.fact, ctx.as_of, ctx.threshold
    ),
    "approx_toxic_score_quantiles": lambda ctx: industries.toxic_score_quantiles(
        ctx.fact
    ),
    "account_health_outlook": lambda ctx: projections.health_outlook(
        ctx.fact, ctx.as_of, threshold=ctx.threshold
    ),
    "industry_trend_forecast": lambda ctx: projections.forecast_trends(
        ctx.fact, ctx.as_of, threshold=ctx.threshold
    ),
    "star_schema_rollup": lambda ctx: star.industry_rollup(star.read_star(ctx.lake)),
    # Revenue and plans
    "company_mrr_by_month": lambda ctx: measures.mrr_by_month(
        ctx.subscriptions, ctx.as_of
    ),
    "churn_after_spike": lambda ctx: retention.churn_by_warning_sign(
        ctx.fact, ctx.as_of, ctx.threshold
    ),
    "mrr_movements": lambda ctx: retention.revenue_bridge(ctx.fact, ctx.as_of),
    "net_revenue_retention": lambda ctx: retention.yearly_retention(
        ctx.fact, ctx.as_of
    ),
    "cohort_revenue_and_load": lambda ctx: retention.cohorts(ctx.fact, ctx.as_of),
    "industry_lifetime_value": lambda ctx: retention.lifetime_value(
        ctx.fact, ctx.as_of, ctx.unit_cost
    ),
    "subscription_active_months": lambda ctx: subscriptions.lifetime_revenue(
        ctx.subscriptions, ctx.as_of
    ),
    "plan_transitions": lambda ctx: subscriptions.transitions(ctx.subscriptions),
    "company_coverage_spells": lambda ctx: subscriptions.coverage_periods(
        ctx.subscriptions
    ),
    "ticket_plan_at_creation": lambda ctx: subscriptions.plan_at_creation(
        ctx.tickets, ctx.subscriptions
    ),
    "plan_cost_to_serve": lambda ctx: subscriptions.cost_to_serve(
        ctx.fact, ctx.subscriptions, ctx.as_of
    ),
    "plan_prorated_revenue": lambda ctx: subscriptions.prorated_revenue(
        ctx.subscriptions, ctx.as_of
    ),
    # Help desk
    "company_support_metrics": lambda ctx: measures.support_by_month(ctx.tickets),
    "high_priority_spikes": lambda ctx: support.priority_spikes(ctx.tickets),
    "ticket_incidents": lambda ctx: support.incidents(ctx.tickets),
    "platform_support_load": lambda ctx: support.platform_load(ctx.tickets),
    "load_growth_causes": lambda ctx: support.decompose_load_growth(
        ctx.tickets, ctx.companies, ctx.as_of
    ),
    "resolution_time_percentiles": lambda ctx: support.resolution_percentiles(
        ctx.tickets
    ),
    "resolution_outlier_limits": lambda ctx: support.resolution_outliers(ctx.tickets),
    "open_ticket_aging": lambda ctx: support.open_ticket_ages(
        ctx.tickets, ctx.companies, ctx.as_of
    ),
    "daily_ticket_backlog": lambda ctx: support.daily_backlog(ctx.tickets, ctx.as_of),
    "approx_ticketing_companies": lambda ctx: support.ticketing_companies(
        ctx.tickets, ctx.companies
    ),
    "approx_heavy_ticket_companies": lambda ctx: support.heavy_hitter_companies(
        ctx.tickets
    ),
    # Data quality
    "approx_source_profile": lambda ctx: profile.profile_columns(ctx.raw),
    "dq_duplicate_keys": lambda ctx: keys.find_duplicate_ids(ctx.raw),
    "dq_orphan_references": lambda ctx: keys.find_orphan_references(ctx.raw),
    "duplicate_account_groups": lambda ctx: keys.find_duplicate_accounts(
        ctx.raw.companies
    ),
    "dq_industry_labels": lambda ctx: keys.find_industry_label_variants(ctx.companies),
    "dq_subscription_conflicts": lambda ctx: subscription_audits.find_status_conflicts(
        ctx.subscriptions, ctx.as_of
    ),
    "dq_subscription_overlaps": lambda ctx: subscription_audits.find_overlaps(
        ctx.subscriptions
    ),
    "dq_ticket_conflicts": lambda ctx: ticket_audits.status_conflicts(
        ctx.tickets, ctx.as_of
    ),
    "dq_telemetry_payloads": lambda ctx: ticket_audits.summarize_telemetry_quality(
        ctx.raw.support_tickets
    ),
    "telemetry_priority_recovery": lambda ctx: ticket_audits.recover_priorities(
        ctx.raw.support_tickets
    ),
    "dq_change_feeds": lambda ctx: feeds.summarize_feeds(
        ctx.raw, ctx.changes, ctx.as_of
    ),
    "dq_repeated_row_impact": lambda ctx: reconciliation.duplicate_row_impact(
        ctx.raw, ctx.fact, ctx.as_of
    ),
    "dq_fact_reconciliation": lambda ctx: reconciliation.reconcile(
        ctx.silver, ctx.fact, ctx.as_of
    ),
    "repaired_monthly_metrics": lambda ctx: gold.build_fact(
        repair.build_repaired_layer(
            ctx.raw, ctx.as_of, silver.read_calendar_limits(ctx.lake)
        ),
        ctx.as_of,
    ),
}
