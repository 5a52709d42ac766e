-- The last twelve months' sums of each company that brought revenue in them.
-- uses: fact
SELECT company_id,
    sum(mrr)::DECIMAL(30, 2) AS mrr,
    sum(effort)::DECIMAL(33, 2) AS support_load,
    sum(priority_tickets)::BIGINT AS priority_tickets
FROM fact
WHERE in_last_year
GROUP BY company_id
HAVING sum(fact.mrr) > 0
