-- The last twelve months' sums of every company.
-- uses: fact
SELECT company_id, industry, sum(mrr) AS mrr, sum(effort) AS support_load
FROM fact
WHERE in_last_year
GROUP BY company_id, industry
