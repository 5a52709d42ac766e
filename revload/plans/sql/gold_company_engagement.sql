-- uses: company_months
SELECT *,
    active_seats / nullif(seats, 0) AS engagement,
    support_load_score / nullif(active_seats, 0) AS load_per_active_seat
FROM (
    SELECT company_id, metric_month, mrr, support_load_score,
        count(DISTINCT workspace_id) AS workspaces,
        coalesce(sum(seats), 0)::BIGINT AS seats,
        coalesce(sum(active_seats), 0)::BIGINT AS active_seats,
        coalesce(sum(logins), 0)::BIGINT AS logins
    FROM company_months
    LEFT JOIN (
        SELECT DISTINCT *, date_trunc('month', usage_month)::DATE AS metric_month
        FROM product_usage
        WHERE seats > 0 AND active_seats BETWEEN 0 AND seats
    ) USING (company_id, metric_month)
    WHERE metric_month <= DATE '2026-06-01'
    GROUP BY company_id, metric_month, mrr, support_load_score
    HAVING mrr > 0 OR count(usage_id) > 0
)
