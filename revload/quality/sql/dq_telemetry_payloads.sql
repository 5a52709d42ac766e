-- uses: parsed_tickets
SELECT ticket_month,
    CASE
        WHEN coalesce(telemetry_metadata, '') = '' THEN 'missing'
        WHEN payload IS NULL THEN 'malformed'
        WHEN priority IS NULL THEN 'no_priority'
        WHEN priority NOT IN ('High', 'Medium', 'Low') THEN 'bad_priority'
        ELSE 'ok'
    END AS verdict,
    count(*) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY ticket_month) AS share
FROM parsed_tickets
GROUP BY ticket_month, verdict
