-- uses: upsert_subscriptions
SELECT company_id, count(*) AS subscriptions,
    coalesce(sum(monthly_amount), 0)::DECIMAL(20, 2) AS mrr
FROM upsert_subscriptions
WHERE company_id IS NOT NULL AND start_date <= DATE '2026-07-31'
    AND (end_date IS NULL OR end_date >= DATE '2026-07-01')
GROUP BY company_id
