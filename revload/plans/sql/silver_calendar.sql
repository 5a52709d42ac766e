-- uses: billed_spans
SELECT months, year(months)::INTEGER AS year
FROM (
    SELECT unnest(generate_series(min(start_month), max(end_month), INTERVAL 1 MONTH))::DATE
        AS months
    FROM billed_spans
)
