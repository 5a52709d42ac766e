-- uses: gold_metrics_as_coded
SELECT 'company_monthly_metrics' AS table_name, check_name, rows_checked, violations,
    violations = 0 AS passed
FROM (
    SELECT count(*) AS rows_checked,
        count(*) - count(DISTINCT (company_id, metric_month)) AS grain_unique,
        count(*) FILTER (mrr < 0) AS mrr_not_negative,
        count(*) FILTER (priority_tickets < 0) AS priority_tickets_not_negative,
        count(*) FILTER (support_load_score < 0) AS load_not_negative,
        count(*) FILTER (high_priority_mom_pct_spike < 0) AS pct_not_negative,
        count(*) - count(high_priority_mom_spike_flag) AS flag_present
    FROM gold_metrics_as_coded
)
UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (rows_checked))))
