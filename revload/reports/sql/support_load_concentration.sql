-- uses: fact
SELECT company_id, row_number() OVER heaviest AS load_rank, support_load, mrr,
    sum(support_load) OVER heaviest / nullif(sum(support_load) OVER (), 0) AS cumulative_load_share,
    sum(mrr) OVER heaviest / nullif(sum(mrr) OVER (), 0) AS cumulative_mrr_share
FROM (
    SELECT company_id,
        sum(if(elapsed, effort, 0))::DECIMAL(33, 2) AS support_load,
        sum(if(elapsed, mrr, 0))::DECIMAL(30, 2) AS mrr
    FROM fact
    GROUP BY company_id
)
WINDOW heaviest AS (ORDER BY support_load DESC, company_id)
