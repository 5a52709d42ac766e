-- uses: loadable_records
SELECT f[1] AS ticket_id, f[2] AS company_id,
    try_cast(f[3] || '+00' AS TIMESTAMPTZ) AS created_at,
    try_cast(f[4] AS DECIMAL(10, 2)) AS resolution_time_hours,
    f[5] AS status, f[6] AS telemetry_metadata, source_file
FROM loadable_records
WHERE feed = 'tickets_csv'
