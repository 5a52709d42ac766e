-- uses: fact
SELECT own.industry, own.high_priority_mom_spike_flag AS spiked, own.toxic,
    count(*) AS company_months,
    count(*) FILTER (coalesce(later.mrr, 0) <= 0) AS churned,
    churned / count(*) AS churn_rate
FROM fact AS own
LEFT JOIN fact AS later ON later.company_id = own.company_id
    AND later.metric_month = own.metric_month + INTERVAL 3 MONTH
WHERE own.mrr > 0 AND own.metric_month <= DATE '2026-03-01'
GROUP BY own.industry, spiked, own.toxic
