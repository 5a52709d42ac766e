-- The ticket dump with the change feed applied and the telemetry still unparsed.
SELECT *, NULL::BIGINT AS last_change_id
FROM raw_support_tickets
ANTI JOIN ticket_updates USING (ticket_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at), change_id
FROM ticket_updates
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY change_id DESC) = 1
