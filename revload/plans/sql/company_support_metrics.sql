-- uses: parsed_tickets
SELECT company_id, ticket_month, count(*) AS tickets,
    count(*) FILTER (priority_class = 'High') AS priority_tickets,
    sum(1 + coalesce(resolution_time_hours, 0))::DECIMAL(23, 2) AS support_load_score
FROM parsed_tickets
WHERE company_id IS NOT NULL AND ticket_month IS NOT NULL
GROUP BY company_id, ticket_month
