-- The gold fact with the terms that the reports use.
-- uses: gold_company_monthly_metrics
SELECT *,
    support_load_score AS effort,
    mrr <> 0 AND support_load_score <> 0 AS loaded,
    mrr > 0 AND support_load_score > 0.30 * mrr AS toxic,
    metric_month <= DATE '2026-06-01' AS elapsed,
    metric_month BETWEEN DATE '2025-07-01' AND DATE '2026-06-01' AS in_last_year,
    min(if(mrr > 0 AND metric_month <= DATE '2026-06-01', metric_month, NULL))
        OVER (PARTITION BY company_id) AS first_paid
FROM gold_company_monthly_metrics
