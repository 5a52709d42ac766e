-- uses: silver_companies, silver_calendar
SELECT 'companies' AS table_name, count(*) AS rows_loaded FROM silver_companies
UNION ALL SELECT 'subscriptions', count(*) FROM raw_subscriptions
UNION ALL SELECT 'support_tickets', count(*) FROM raw_support_tickets
UNION ALL SELECT 'calendar', count(*) FROM silver_calendar
