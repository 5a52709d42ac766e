-- uses: parsed_tickets
WITH steps AS (
    SELECT *,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER in_order) > 86400000000 AS opens
    FROM parsed_tickets
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY company_id ORDER BY created_at)
),
bursts AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY company_id ORDER BY created_at) AS burst
    FROM steps
)
SELECT company_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(DISTINCT ticket_id) AS distinct_tickets,
    count(*) AS tickets,
    count(*) FILTER (priority_class = 'High') AS priority_tickets,
    (count(*) + coalesce(sum(resolution_time_hours), 0))::DECIMAL(23, 2) AS support_load
FROM bursts
GROUP BY company_id, burst
HAVING distinct_tickets >= 3
