-- uses: billed_spans
SELECT subscription_id, company_id, start_month, end_month,
    len(months)::INTEGER AS active_months,
    (amount * len([m FOR m IN months IF m <= DATE '2026-06-01']))::DECIMAL(20, 2) AS earned_revenue,
    (amount * len([m FOR m IN months IF m > DATE '2026-06-01']))::DECIMAL(20, 2) AS future_revenue
FROM (
    SELECT *, coalesce(generate_series(start_month, end_month, INTERVAL 1 MONTH), []) AS months
    FROM billed_spans
)
