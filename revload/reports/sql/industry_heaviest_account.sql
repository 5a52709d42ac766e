-- uses: company_year
SELECT industry, company_id,
    if(all_load > 0, support_load / all_load, NULL) AS load_share,
    if(all_mrr > 0, all_load / all_mrr, NULL) AS load_ratio,
    if(other_mrr > 0, other_load / other_mrr, NULL) AS ratio_without,
    (all_mrr > 0 AND all_load > 0.30 * all_mrr)
        <> (other_mrr > 0 AND other_load > 0.30 * other_mrr) AS decides_verdict
FROM (
    SELECT *,
        sum(mrr) OVER (PARTITION BY industry) AS all_mrr,
        sum(support_load) OVER (PARTITION BY industry) AS all_load,
        all_mrr - mrr AS other_mrr,
        all_load - support_load AS other_load
    FROM company_year
    QUALIFY row_number() OVER (PARTITION BY industry ORDER BY support_load DESC, company_id) = 1
)
