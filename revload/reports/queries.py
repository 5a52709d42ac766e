"""Named queries that run the reports on a directory of extracts, as of the dump date."""

from pyspark.sql import DataFrame, SparkSession

from revload.plans.dumps import (
    load_companies,
    load_fact,
    load_revenue_fact,
    load_silver,
    load_subscriptions,
    load_tickets,
)
from revload.quality.queries import duplicate_account_groups
from revload.reports import accounts, industries, retention, subscriptions, support
from revload.sources.extracts import DUMP_DATE


def toxic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support load as a percentage of revenue for each company-month that has both."""
    return accounts.toxic_scores(load_fact(spark, data_dir))


def toxic_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's streaks of consecutive toxic months."""
    return accounts.toxic_runs(load_fact(spark, data_dir), DUMP_DATE)


def rolling_toxic_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling three-month load-to-revenue ratio."""
    return accounts.rolling_toxicity(load_fact(spark, data_dir), DUMP_DATE)


def most_expensive_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies in each industry by load-to-revenue ratio."""
    return accounts.most_expensive(load_fact(spark, data_dir))


def unpaid_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize support given to prospects, before a first payment, or after a lapse."""
    return accounts.unpaid_load(load_fact(spark, data_dir), DUMP_DATE)


def support_load_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by support load, with cumulative shares of total load and revenue."""
    return accounts.load_concentration(load_fact(spark, data_dir), DUMP_DATE)


def toxic_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the accounts, revenue and load flagged at toxic thresholds from 10% to 100%."""
    return accounts.threshold_sweep(load_fact(spark, data_dir), DUMP_DATE)


def expiring_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts expiring within 90 days, with the price uplift their support load requires."""
    return accounts.expiring(
        load_fact(spark, data_dir), load_subscriptions(spark, data_dir), DUMP_DATE
    )


def customer_group_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the combined toxicity of each customer with multiple company IDs."""
    account_groups = duplicate_account_groups(spark, data_dir)
    return accounts.group_toxicity(
        load_fact(spark, data_dir), account_groups, DUMP_DATE
    )


def most_expensive_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five industries by load-to-revenue ratio."""
    return industries.most_expensive(load_fact(spark, data_dir))


def industry_ratio_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries over all months, months with revenue and load, and under the legacy rules."""
    return industries.ratio_by_basis(load_silver(spark, data_dir), DUMP_DATE)


def toxic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag industry-years where support cost exceeds 30% of revenue."""
    return industries.toxic_years(load_fact(spark, data_dir))


def growth_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag industry-months where revenue grows and load grows at least twice as fast."""
    return industries.monthly_divergence(load_fact(spark, data_dir))


def industry_sustainability_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each industry as sustainable, diverging, toxic or without revenue."""
    return industries.scorecard(load_fact(spark, data_dir), DUMP_DATE)


def industry_heaviest_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each industry's highest-load company and whether excluding it changes the verdict."""
    return industries.highest_load_account(load_fact(spark, data_dir), DUMP_DATE)


def approx_toxic_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate toxic score quantiles for each industry."""
    return industries.toxic_score_quantiles(load_fact(spark, data_dir))


def churn_after_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate three months after a ticket spike or a toxic month."""
    return retention.churn_by_warning_sign(load_fact(spark, data_dir), DUMP_DATE)


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly new, reactivated, expansion, contraction and churned MRR per industry."""
    return retention.revenue_bridge(load_revenue_fact(spark, data_dir), DUMP_DATE)


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year net and gross revenue retention."""
    return retention.yearly_retention(load_revenue_fact(spark, data_dir), DUMP_DATE)


def cohort_revenue_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize paying companies, revenue and load by monthly cohort and cohort age."""
    return retention.cohorts(load_fact(spark, data_dir), DUMP_DATE)


def industry_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer lifetime value, net of support cost, by industry and tenure month."""
    return retention.lifetime_value(load_fact(spark, data_dir), DUMP_DATE)


def subscription_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's active months, revenue to date and contracted future revenue."""
    return subscriptions.lifetime_revenue(
        load_subscriptions(spark, data_dir), DUMP_DATE
    )


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plan renewals, upgrades and downgrades, and their effect on revenue."""
    return subscriptions.transitions(load_subscriptions(spark, data_dir))


def company_coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each company's subscriptions into continuous coverage periods and report the gaps."""
    return subscriptions.coverage_periods(load_subscriptions(spark, data_dir))


def ticket_plan_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ticket with its company's plan and MRR as of the ticket's creation date."""
    subscriptions_df = load_subscriptions(spark, data_dir)
    return subscriptions.plan_at_creation(
        load_tickets(spark, data_dir), subscriptions_df
    )


def plan_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate support load across plans to identify those that are underpriced."""
    subscriptions_df = load_subscriptions(spark, data_dir)
    return subscriptions.cost_to_serve(
        load_fact(spark, data_dir), subscriptions_df, DUMP_DATE
    )


def plan_prorated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's MRR with daily prorated revenue to show the effect of whole months."""
    return subscriptions.prorated_revenue(
        load_subscriptions(spark, data_dir), DUMP_DATE
    )


def high_priority_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-months where high-priority tickets more than tripled or rose from zero."""
    return support.priority_spikes(load_tickets(spark, data_dir))


def ticket_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's bursts of three or more tickets, each within a day of the previous."""
    return support.incidents(load_tickets(spark, data_dir))


def platform_support_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate support load by browser, by operating system and by both."""
    return support.platform_load(load_tickets(spark, data_dir))


def load_growth_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each industry's yearly load change into company count, ticket volume and effort."""
    companies = load_companies(spark, data_dir)
    return support.decompose_load_growth(
        load_tickets(spark, data_dir), companies, DUMP_DATE
    )


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of resolution hours per month and priority."""
    return support.resolution_percentiles(load_tickets(spark, data_dir))


def resolution_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution time outlier bounds per priority, and the hours logged outside them."""
    return support.resolution_outliers(load_tickets(spark, data_dir))


def open_ticket_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and age of open tickets per industry."""
    companies = load_companies(spark, data_dir)
    return support.open_ticket_ages(load_tickets(spark, data_dir), companies, DUMP_DATE)


def daily_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and backlog tickets per day and priority."""
    return support.daily_backlog(load_tickets(spark, data_dir), DUMP_DATE)


def approx_ticketing_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies filing tickets per industry, by month and trailing year."""
    return support.ticketing_companies(
        load_tickets(spark, data_dir), load_companies(spark, data_dir)
    )


def approx_heavy_ticket_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that file at least 0.1% of all tickets."""
    return support.heavy_hitter_companies(load_tickets(spark, data_dir))
