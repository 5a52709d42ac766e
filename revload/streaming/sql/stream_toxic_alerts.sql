-- uses: fact
SELECT company_id, metric_month, industry, mrr, support_load_score, effort / mrr AS load_ratio
FROM fact
WHERE toxic
