-- uses: landing_file_audit
SELECT table_name,
    coalesce(sum(records) FILTER (loadable), 0)::BIGINT AS rows_loaded,
    count(*) FILTER (loadable) AS files_loaded,
    count(*) FILTER (NOT loadable) AS files_refused
FROM (
    VALUES
        ('raw_companies', 'companies_csv'),
        ('raw_subscriptions', 'subscriptions_csv'),
        ('raw_support_tickets', 'tickets_csv')
) AS bronze (table_name, feed)
LEFT JOIN landing_file_audit USING (feed)
GROUP BY table_name
