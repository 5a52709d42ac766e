-- uses: gold_company_monthly_metrics
SELECT
    CASE grouping(industry, year, quarter)
        WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'industry' ELSE 'total'
    END AS level,
    industry, year, quarter,
    sum(mrr)::DECIMAL(30, 2) AS mrr,
    sum(support_load_score)::DECIMAL(33, 2) AS support_load,
    sum(priority_tickets)::BIGINT AS priority_tickets,
    count(DISTINCT company_id) FILTER (mrr > 0) AS paying_companies,
    count(*) FILTER (high_priority_mom_spike_flag) AS spike_months
FROM (
    SELECT *, year(metric_month)::INTEGER AS year, quarter(metric_month)::INTEGER AS quarter
    FROM gold_company_monthly_metrics
)
GROUP BY ROLLUP (industry, year, quarter)
HAVING count(*) > 0
