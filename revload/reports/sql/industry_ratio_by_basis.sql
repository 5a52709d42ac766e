-- uses: fact, gold_metrics_as_coded
SELECT *, row_number() OVER (
    PARTITION BY basis ORDER BY expense_ratio DESC NULLS LAST, industry NULLS LAST
)::INTEGER AS ratio_rank
FROM (
    SELECT basis, industry,
        sum(mrr)::DECIMAL(30, 2) AS mrr,
        sum(effort)::DECIMAL(33, 2) AS support_load,
        sum(effort * 100) / nullif(sum(mrr * 100), 0) AS expense_ratio
    FROM (
        SELECT 'all' AS basis, industry, mrr, effort FROM fact
        UNION ALL
        SELECT 'loaded', industry, mrr, effort FROM fact WHERE loaded
        UNION ALL
        SELECT 'as_coded', industry, mrr, support_load_score FROM gold_metrics_as_coded
        WHERE mrr <> 0 AND support_load_score <> 0
    )
    GROUP BY basis, industry
)
