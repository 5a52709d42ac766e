SELECT ticket_id, company_id, created_at, resolution_time_hours, status,
    if(json_valid(telemetry_metadata), telemetry_metadata, NULL) ->> '$.priority' AS priority,
    changed_at,
    change_id AS last_change_id,
    count(DISTINCT change_id) OVER (PARTITION BY ticket_id) AS changes
FROM ticket_updates
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
