-- uses: fact
SELECT industry, mrr, support_load,
    if(mrr > 0, support_load / mrr, NULL) AS load_ratio,
    if(old_mrr > 0, (mrr - old_mrr) / old_mrr, NULL) AS mrr_growth,
    if(old_load > 0, (support_load - old_load) / old_load, NULL) AS load_growth,
    CASE
        WHEN mrr <= 0 THEN 'no_revenue'
        WHEN support_load > 0.30 * mrr THEN 'toxic'
        WHEN mrr_growth > 0 AND old_load > 0
            AND (support_load - old_load) * old_mrr >= 2 * (mrr - old_mrr) * old_load
            THEN 'diverging'
        ELSE 'sustainable'
    END AS verdict
FROM (
    SELECT industry,
        sum(if(in_last_year, mrr, 0))::DECIMAL(30, 2) AS mrr,
        sum(if(in_last_year, effort, 0))::DECIMAL(33, 2) AS support_load,
        sum(mrr) FILTER (metric_month BETWEEN '2024-07-01' AND '2025-06-01') AS old_mrr,
        sum(effort) FILTER (metric_month BETWEEN '2024-07-01' AND '2025-06-01') AS old_load
    FROM fact
    GROUP BY industry
)
