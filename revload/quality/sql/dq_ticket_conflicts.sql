-- uses: parsed_tickets
SELECT * FROM (
    SELECT ticket_id, company_id,
        unnest([
            if(lower(status) = 'solved' AND hours IS NULL, 'solved_without_hours', NULL),
            if(lower(status) = 'open' AND hours IS NOT NULL, 'open_with_hours', NULL),
            if(lower(status) IN ('open', 'solved'), NULL, 'unknown_status'),
            if(hours <= 0, 'hours_not_positive', NULL),
            if(created_at IS NULL, 'undated', NULL),
            if(ticket_day > DATE '2026-06-30', 'filed_in_future', NULL)
        ]) AS issue,
        status, created_at, resolution_time_hours
    FROM (SELECT *, resolution_time_hours AS hours FROM parsed_tickets)
)
WHERE issue IS NOT NULL
