-- uses: loadable_records
SELECT f[1] AS subscription_id, f[2] AS company_id, f[3] AS plan_name,
    try_cast(f[4] AS DECIMAL(10, 2)) AS monthly_amount, f[5] AS status,
    try_cast(f[6] AS DATE) AS start_date, try_cast(f[7] AS DATE) AS end_date, source_file
FROM loadable_records
WHERE feed = 'subscriptions_csv'
