-- uses: fact
WITH quarters AS (
    SELECT own.company_id, own.metric_month,
        sum(recent.mrr)::DECIMAL(30, 2) AS mrr_3m,
        sum(recent.effort)::DECIMAL(33, 2) AS load_3m,
        load_3m / nullif(mrr_3m, 0) AS load_ratio,
        load_3m > 0.30 * mrr_3m AS is_toxic
    FROM fact AS own
    JOIN fact AS recent ON recent.company_id = own.company_id
        AND date_diff('month', recent.metric_month, own.metric_month) BETWEEN 0 AND 2
    WHERE own.elapsed
    GROUP BY own.company_id, own.metric_month
    HAVING mrr_3m > 0
)
SELECT own.*, own.is_toxic AND earlier.is_toxic IS NOT TRUE AS newly_toxic
FROM quarters AS own
LEFT JOIN quarters AS earlier ON earlier.company_id = own.company_id
    AND earlier.metric_month + INTERVAL 1 MONTH = own.metric_month
