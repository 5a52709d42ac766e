SELECT orphans.*, (
    SELECT min(company_id) FROM raw_companies
    WHERE upper(trim(company_id, ' ')) = upper(trim(orphans.company_id, ' '))
) AS likely_company_id
FROM (
    SELECT company_id,
        count(subscription_id) AS subscriptions,
        count(ticket_id) AS tickets,
        coalesce(sum(monthly_amount), 0)::DECIMAL(20, 2) AS monthly_amount,
        coalesce(sum(resolution_time_hours), 0)::DECIMAL(20, 2) AS resolution_hours
    FROM (SELECT * FROM raw_subscriptions UNION ALL BY NAME SELECT * FROM raw_support_tickets)
    ANTI JOIN raw_companies USING (company_id)
    GROUP BY company_id
) AS orphans
