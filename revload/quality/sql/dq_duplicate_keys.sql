SELECT *, versions > 1 AS conflicting
FROM (
    SELECT 'raw_companies' AS table_name, company_id AS key_value, count(*) AS row_count,
        count(DISTINCT raw_companies) AS versions
    FROM raw_companies GROUP BY company_id
    UNION ALL
    SELECT 'raw_subscriptions', subscription_id, count(*), count(DISTINCT raw_subscriptions)
    FROM raw_subscriptions GROUP BY subscription_id
    UNION ALL
    SELECT 'raw_support_tickets', ticket_id, count(*), count(DISTINCT raw_support_tickets)
    FROM raw_support_tickets GROUP BY ticket_id
)
WHERE row_count > 1
