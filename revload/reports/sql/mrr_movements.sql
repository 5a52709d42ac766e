-- uses: fact
SELECT industry, metric_month,
    sum(p)::DECIMAL(30, 2) AS opening_mrr,
    sum(if(metric_month = first_paid, c, 0))::DECIMAL(30, 2) AS new_mrr,
    sum(if(p = 0 AND metric_month > first_paid, c, 0))::DECIMAL(30, 2) AS reactivated_mrr,
    sum(if(p > 0 AND c > p, c - p, 0))::DECIMAL(30, 2) AS expansion_mrr,
    sum(if(c > 0 AND c < p, p - c, 0))::DECIMAL(30, 2) AS contraction_mrr,
    sum(if(c = 0, p, 0))::DECIMAL(30, 2) AS churned_mrr,
    sum(c)::DECIMAL(30, 2) AS closing_mrr
FROM (
    SELECT *, greatest(mrr, 0) AS c,
        lag(greatest(mrr, 0), 1, 0) OVER (PARTITION BY company_id ORDER BY metric_month) AS p
    FROM fact
    WHERE elapsed
)
GROUP BY industry, metric_month
