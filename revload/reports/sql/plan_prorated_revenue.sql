-- uses: billed_months
SELECT plan_name, metric_month,
    sum(amount)::DECIMAL(30, 2) AS mrr,
    sum(amount * greatest(
        least(end_date, last_day(metric_month)) - greatest(start_date, metric_month) + 1, 0
    )) / day(last_day(metric_month)) AS prorated_revenue
FROM billed_months
WHERE company_id IS NOT NULL AND metric_month <= DATE '2026-06-01'
GROUP BY plan_name, metric_month
