-- uses: silver_companies, company_months
WITH expired AS (
    SELECT company_id, true AS is_expired
    FROM silver_companies AS c
    WHERE epoch_us(created_at) < epoch_us(TIMESTAMP '2024-07-01')
        AND NOT EXISTS (
            FROM raw_subscriptions AS s
            WHERE s.company_id = c.company_id AND coalesce(end_date >= DATE '2024-07-01', true)
        )
        AND NOT EXISTS (
            FROM raw_support_tickets AS t
            WHERE t.company_id = c.company_id
                AND epoch_us(t.created_at) >= epoch_us(TIMESTAMP '2024-07-01')
        )
),
owners AS (
    SELECT 'companies' AS table_name, company_id FROM silver_companies
    UNION ALL SELECT 'subscriptions', company_id FROM raw_subscriptions
    UNION ALL SELECT 'support_tickets', company_id FROM raw_support_tickets
    UNION ALL SELECT 'company_monthly_metrics', company_id FROM company_months
)
SELECT table_name,
    count(is_expired) AS rows_erased,
    count(owners.table_name) - count(is_expired) AS rows_kept,
    count(DISTINCT company_id) FILTER (is_expired IS NULL) AS companies_kept
FROM (
    VALUES ('companies'), ('subscriptions'), ('support_tickets'), ('company_monthly_metrics')
) AS purged (table_name)
LEFT JOIN owners USING (table_name)
LEFT JOIN expired USING (company_id)
GROUP BY table_name
