-- uses: company_year, duplicate_account_groups
SELECT group_id, count(*) AS accounts,
    count(*) FILTER (y.mrr > 0 AND y.support_load > 0.30 * y.mrr) AS toxic_accounts,
    sum(y.mrr)::DECIMAL(30, 2) AS mrr,
    sum(y.support_load)::DECIMAL(33, 2) AS support_load,
    sum(y.mrr) > 0 AND sum(y.support_load) > 0.30 * sum(y.mrr) AS is_toxic
FROM company_year AS y
JOIN duplicate_account_groups USING (company_id)
WHERE group_size > 1
GROUP BY group_id
