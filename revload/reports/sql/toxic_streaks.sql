-- uses: fact
SELECT company_id, min(metric_month) AS first_month, max(metric_month) AS last_month,
    count(*)::INTEGER AS streak_months,
    sum(mrr)::DECIMAL(30, 2) AS mrr,
    sum(effort)::DECIMAL(33, 2) AS support_load,
    max(metric_month) = DATE '2026-06-01' AS ongoing
FROM (
    SELECT *,
        count(*) FILTER (NOT toxic) OVER (PARTITION BY company_id ORDER BY metric_month) AS breaks
    FROM fact
)
WHERE toxic AND elapsed
GROUP BY company_id, breaks
