SELECT company_id, company_name, created_at, industry
FROM raw_companies
WHERE company_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_id
    ORDER BY created_at DESC NULLS LAST, company_name NULLS LAST, industry NULLS LAST
) = 1
