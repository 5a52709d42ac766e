-- uses: subscription_active_months, parsed_tickets, silver_calendar, gold_company_monthly_metrics
WITH source_rows AS (
    SELECT 'raw_subscriptions' AS source, company_id, start_month AS month,
        active_months > 0 AS has_month, earned_revenue + future_revenue AS worth
    FROM subscription_active_months
    UNION ALL
    SELECT 'raw_support_tickets', company_id, ticket_month,
        ticket_month IN (SELECT months FROM silver_calendar), 1 + coalesce(resolution_time_hours, 0)
    FROM parsed_tickets
),
judged AS (
    SELECT source, worth,
        CASE
            WHEN (company_id IN (SELECT company_id FROM raw_companies)) IS NOT TRUE
                THEN 'unknown_company'
            WHEN month IS NULL THEN 'no_date'
            WHEN has_month THEN 'counted'
            ELSE 'no_month'
        END AS fate
    FROM source_rows
),
accounts AS (
    SELECT *, unnest(['unknown_company', 'no_date', 'no_month', 'counted']) AS fate
    FROM (
        SELECT 'raw_subscriptions' AS source, sum(mrr) AS in_fact FROM gold_company_monthly_metrics
        UNION ALL
        SELECT 'raw_support_tickets', sum(support_load_score) FROM gold_company_monthly_metrics
    )
)
SELECT source, fate, count(worth) AS row_count,
    coalesce(sum(worth), 0)::DECIMAL(33, 2) AS source_total,
    if(fate = 'counted', coalesce(in_fact, 0), NULL)::DECIMAL(33, 2) AS fact_total
FROM accounts
LEFT JOIN judged USING (source, fate)
GROUP BY source, fate, in_fact
