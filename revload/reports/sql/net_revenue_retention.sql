-- uses: fact
SELECT later.industry, later.metric_month,
    count(*) AS base_companies,
    count(*) FILTER (later.mrr > 0) AS retained_companies,
    sum(base.mrr)::DECIMAL(30, 2) AS base_mrr,
    sum(greatest(later.mrr, 0)) / sum(base.mrr) AS net_retention,
    sum(least(greatest(later.mrr, 0), base.mrr)) / sum(base.mrr) AS gross_retention
FROM fact AS base
JOIN fact AS later ON later.company_id = base.company_id
    AND later.metric_month = base.metric_month + INTERVAL 1 YEAR
WHERE base.mrr > 0 AND later.elapsed
GROUP BY later.industry, later.metric_month
