-- uses: fact
SELECT *,
    if(mrr > 0, support_cost / mrr, NULL) AS cost_ratio,
    mrr > 0 AND support_cost > 0.30 * mrr AS is_toxic
FROM (
    SELECT industry, year(metric_month)::INTEGER AS year,
        count(DISTINCT company_id) AS companies,
        sum(mrr)::DECIMAL(30, 2) AS mrr,
        sum(effort)::DECIMAL(33, 2) AS support_cost
    FROM fact
    WHERE loaded
    GROUP BY ALL
)
