-- uses: fact, billed_months
SELECT plan_name, metric_month, count(*) AS subscriptions,
    sum(amount)::DECIMAL(30, 2) AS mrr,
    sum(share) AS allocated_load,
    sum(share) / sum(amount) AS load_ratio
FROM (
    SELECT plan_name, metric_month, amount,
        effort * (amount / sum(amount) OVER (PARTITION BY company_id, metric_month)) AS share
    FROM billed_months
    JOIN fact USING (company_id, metric_month)
    WHERE elapsed AND amount > 0
)
GROUP BY plan_name, metric_month
