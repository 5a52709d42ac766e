-- One row per subscription row and month that it bills.
-- uses: billed_spans
SELECT *, unnest(generate_series(start_month, end_month, INTERVAL 1 MONTH))::DATE AS metric_month
FROM billed_spans
