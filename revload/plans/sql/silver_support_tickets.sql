-- uses: parsed_tickets
SELECT ticket_id, company_id, created_at, resolution_time_hours, status, browser, os, priority,
    to_timestamp(epoch(ticket_month)) AS metric_month
FROM parsed_tickets
