WITH RECURSIVE named AS (
    SELECT DISTINCT company_id,
        nullif(regexp_replace(lower(company_name), '[ .,-]', '', 'g'), '') AS name_key
    FROM raw_companies
),
reachable (company_id, other_id) AS (
    SELECT company_id, company_id FROM named
    UNION
    SELECT reachable.company_id, namesake.company_id
    FROM reachable
    JOIN named ON named.company_id = reachable.other_id
    JOIN named AS namesake USING (name_key)
)
SELECT company_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY company_id
