-- uses: parsed_tickets
SELECT ticket_id, company_id, priority AS parsed_priority,
    CASE regexp_extract(
        lower(telemetry_metadata), 'priority[ "'':=]+(high|medium|low)([^a-z]|$)', 1
    )
        WHEN 'high' THEN 'High' WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low'
    END AS recovered_priority
FROM parsed_tickets
WHERE priority IS NULL OR priority NOT IN ('High', 'Medium', 'Low')
