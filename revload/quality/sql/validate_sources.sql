-- uses: parsed_tickets
WITH tallies AS (
    SELECT 'raw_companies' AS table_name, count(*) AS rows_checked,
        count(*) - count(DISTINCT company_id) AS id_unique,
        count(*) - count(company_id) AS ids_present
    FROM raw_companies
    UNION ALL BY NAME
    SELECT 'raw_subscriptions' AS table_name, count(*) AS rows_checked,
        count(*) - count(DISTINCT subscription_id) AS id_unique,
        count(*) FILTER (subscription_id IS NULL OR company_id IS NULL) AS ids_present,
        count(*) FILTER (monthly_amount IS NULL OR monthly_amount < 0) AS amount_not_negative
    FROM raw_subscriptions
    UNION ALL BY NAME
    SELECT 'raw_support_tickets' AS table_name, count(*) AS rows_checked,
        count(*) - count(DISTINCT ticket_id) AS id_unique,
        count(*) FILTER (ticket_id IS NULL OR company_id IS NULL) AS ids_present,
        count(*) - count(payload) AS telemetry_is_json,
        count(*) - count(*) FILTER (priority IN ('High', 'Medium', 'Low')) AS priority_accepted
    FROM parsed_tickets
)
SELECT table_name, check_name, rows_checked, violations, violations = 0 AS passed
FROM tallies
UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (table_name, rows_checked))))
