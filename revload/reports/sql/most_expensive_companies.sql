-- uses: fact
SELECT industry,
    row_number() OVER (PARTITION BY industry ORDER BY expense_ratio DESC, company_id)::INTEGER
        AS ratio_rank,
    * EXCLUDE (industry)
FROM (
    SELECT industry, company_id, company_name,
        sum(mrr)::DECIMAL(30, 2) AS mrr,
        sum(effort)::DECIMAL(33, 2) AS support_load,
        sum(effort * 100) / nullif(sum(mrr * 100), 0) AS expense_ratio
    FROM fact
    WHERE loaded
    GROUP BY ALL
)
WHERE mrr > 0
QUALIFY ratio_rank <= 5
