-- uses: silver_companies, silver_subscriptions, silver_support_tickets, silver_calendar
WITH tallies AS (
    SELECT 'companies' AS table_name, count(*) AS rows_checked,
        count(*) - count(DISTINCT company_id) AS key_unique
    FROM silver_companies
    UNION ALL BY NAME
    SELECT 'subscriptions' AS table_name, count(*) AS rows_checked,
        count(*) - count(DISTINCT subscription_id) AS key_unique,
        count(*) FILTER (monthly_amount = 0) AS amount_not_zero
    FROM silver_subscriptions
    UNION ALL BY NAME
    SELECT 'support_tickets' AS table_name, count(*) AS rows_checked,
        count(*) - count(DISTINCT ticket_id) AS key_unique,
        count(*) FILTER (resolution_time_hours <= 0) AS hours_positive,
        count(*) FILTER (priority NOT IN ('High', 'Medium', 'Low')) AS priority_accepted
    FROM silver_support_tickets
    UNION ALL BY NAME
    SELECT 'calendar' AS table_name, count(*) AS rows_checked,
        count(*) - count(DISTINCT months) AS key_unique,
        count(*) FILTER (months > DATE '2026-06-30') AS no_future_month
    FROM silver_calendar
)
SELECT table_name, check_name, rows_checked, violations, violations = 0 AS passed
FROM tallies
UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (table_name, rows_checked))))
