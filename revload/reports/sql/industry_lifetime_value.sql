-- uses: fact
WITH months AS (
    SELECT *,
        row_number() OVER in_order AS tenure,
        bool_and(mrr > 0) OVER in_order AS alive,
        lead(mrr) OVER in_order AS next_mrr
    FROM fact
    WHERE elapsed AND metric_month >= first_paid
    WINDOW in_order AS (PARTITION BY company_id ORDER BY metric_month)
),
tenures AS (
    SELECT industry, tenure::INT AS tenure, count(*) AS companies, count(next_mrr) AS observed,
        count(*) FILTER (next_mrr <= 0) AS churned, avg(mrr) AS revenue, avg(effort) AS cost
    FROM months
    WHERE alive
    GROUP BY ALL
),
survivals AS (
    SELECT *, coalesce(product(1 - churned / nullif(observed, 0)) OVER (
        PARTITION BY industry ORDER BY tenure ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS survival
    FROM tenures
)
SELECT industry, tenure, companies, observed, churned, survival,
    sum(survival * revenue) OVER so_far AS expected_revenue,
    sum(survival * cost) OVER so_far AS expected_support_cost,
    expected_revenue - expected_support_cost AS lifetime_value
FROM survivals
WINDOW so_far AS (PARTITION BY industry ORDER BY tenure)
