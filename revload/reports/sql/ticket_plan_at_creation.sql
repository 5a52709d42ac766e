-- uses: parsed_tickets, covering_rows
WITH in_force AS (
    SELECT days.company_id, ticket_day, count(*) AS held, sum(monthly_amount) AS amount,
        first(plan_name ORDER BY monthly_amount DESC NULLS LAST, plan_name NULLS LAST) AS main_plan
    FROM (SELECT DISTINCT company_id, ticket_day FROM parsed_tickets) AS days
    JOIN covering_rows ON covering_rows.company_id = days.company_id
        AND ticket_day BETWEEN start_date AND last_day
    GROUP BY days.company_id, ticket_day
)
SELECT ticket_id, company_id, created_at,
    coalesce(held, 0) AS active_subscriptions,
    coalesce(amount, 0)::DECIMAL(20, 2) AS active_amount,
    main_plan
FROM parsed_tickets
LEFT JOIN in_force USING (company_id, ticket_day)
