-- uses: fact
WITH cohorts AS (
    SELECT first_paid AS cohort_month,
        date_diff('month', first_paid, metric_month)::INTEGER AS months_since,
        count(*) AS cohort_size,
        count(*) FILTER (mrr > 0) AS paying_companies,
        sum(mrr)::DECIMAL(30, 2) AS mrr,
        sum(effort)::DECIMAL(33, 2) AS support_load
    FROM fact
    WHERE elapsed AND metric_month >= first_paid
    GROUP BY ALL
)
SELECT cohorts.*, cohorts.mrr / outset.mrr AS revenue_retention
FROM cohorts
JOIN cohorts AS outset ON outset.cohort_month = cohorts.cohort_month AND outset.months_since = 0
