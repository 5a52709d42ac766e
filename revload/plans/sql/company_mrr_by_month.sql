-- uses: billed_months
SELECT company_id, metric_month, count(*) AS subscriptions, sum(amount)::DECIMAL(20, 2) AS mrr
FROM billed_months
WHERE company_id IS NOT NULL
GROUP BY company_id, metric_month
