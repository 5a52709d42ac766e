-- uses: loadable_records
SELECT f[1] AS company_id, f[2] AS company_name,
    try_cast(f[3] || '+00' AS TIMESTAMPTZ) AS created_at, f[4] AS industry, source_file
FROM loadable_records
WHERE feed = 'companies_csv'
