-- uses: silver_companies
SELECT *, NULL::BIGINT AS last_change_id
FROM silver_companies
ANTI JOIN company_updates USING (company_id)
UNION ALL
SELECT company_id, company_name, created_at, industry, change_id
FROM company_updates
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY change_id DESC) = 1
