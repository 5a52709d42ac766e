-- uses: company_months, company_months_without_repeats
SELECT metric_month,
    sum(reported.mrr)::DECIMAL(30, 2) AS mrr,
    sum(reported.mrr - once.mrr)::DECIMAL(31, 2) AS repeated_mrr,
    sum(reported.support_load_score)::DECIMAL(33, 2) AS support_load,
    sum(reported.support_load_score - once.support_load_score)::DECIMAL(34, 2) AS repeated_load
FROM company_months AS reported
JOIN company_months_without_repeats AS once USING (company_id, metric_month)
GROUP BY metric_month
