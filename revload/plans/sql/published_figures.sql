-- uses: as_of, run_silver_layer, company_months
SELECT day AS as_of, table_name, rows_loaded AS rows_by_folder, rows_loaded AS rows_by_name,
    mrr::DECIMAL(30, 2) AS mrr, support_load::DECIMAL(33, 2) AS support_load
FROM as_of, (
    SELECT * FROM run_silver_layer
    UNION ALL BY NAME
    SELECT 'company_monthly_metrics' AS table_name, count(*) AS rows_loaded,
        coalesce(sum(mrr), 0) AS mrr, coalesce(sum(support_load_score), 0) AS support_load
    FROM company_months
)
