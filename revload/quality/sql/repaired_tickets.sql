-- uses: parsed_tickets, dq_orphan_references
SELECT ticket_id, coalesce(likely_company_id, company_id) AS company_id, created_at,
    resolution_time_hours, status, json_object('priority', repaired)::VARCHAR AS telemetry_metadata
FROM (
    SELECT *,
        regexp_extract(lower(telemetry_metadata), 'priority[ "'':=]+(high|medium|low)([^a-z]|$)', 1)
            AS in_text,
        if(priority_class = 'Unknown', nullif(in_text, ''), lower(priority_class)) AS repaired
    FROM parsed_tickets
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id
        ORDER BY lower(status) IS DISTINCT FROM 'solved',
            company_id, created_at, resolution_time_hours, status, browser, os, repaired
    ) = 1
)
LEFT JOIN dq_orphan_references USING (company_id)
