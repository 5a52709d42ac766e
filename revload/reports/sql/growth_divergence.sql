-- uses: fact
SELECT industry, metric_month, mrr, support_load,
    if(old_mrr > 0, (mrr - old_mrr) / old_mrr, NULL) AS mrr_growth,
    if(old_load > 0, (support_load - old_load) / old_load, NULL) AS load_growth,
    coalesce(mrr_growth > 0 AND old_load > 0
        AND (support_load - old_load) * old_mrr >= 2 * (mrr - old_mrr) * old_load, false)
        AS diverging
FROM (
    SELECT industry, metric_month,
        sum(mrr)::DECIMAL(30, 2) AS mrr,
        sum(effort)::DECIMAL(33, 2) AS support_load,
        lag(sum(mrr)) OVER months AS old_mrr,
        lag(sum(effort)) OVER months AS old_load
    FROM fact
    GROUP BY industry, metric_month
    WINDOW months AS (PARTITION BY industry ORDER BY metric_month)
)
