-- uses: bronze_ingest_support_tickets
SELECT source_file, count(*) AS rows_stored,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM bronze_ingest_support_tickets
GROUP BY source_file
