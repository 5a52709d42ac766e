-- uses: fact
SELECT company_id, company_name, industry, metric_month,
    try_cast(round(thousandths::DECIMAL(30, 0) * 0.001, 2) AS DECIMAL(10, 2)) AS toxic_score
FROM (
    SELECT *, (effort * 100)::HUGEINT * 100000 // (mrr * 100)::HUGEINT AS thousandths
    FROM fact
    WHERE loaded
)
