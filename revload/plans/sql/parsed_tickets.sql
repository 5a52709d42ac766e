-- Every raw ticket with what can be read from its telemetry and its time.
SELECT *,
    payload ->> 'browser' AS browser,
    payload ->> 'os' AS os,
    payload ->> 'priority' AS priority,
    CASE upper(payload ->> 'priority')
        WHEN 'HIGH' THEN 'High' WHEN 'MEDIUM' THEN 'Medium' WHEN 'LOW' THEN 'Low' ELSE 'Unknown'
    END AS priority_class,
    date_trunc('month', ticket_day)::DATE AS ticket_month
FROM (
    SELECT *,
        CASE WHEN json_valid(telemetry_metadata) AND regexp_matches(telemetry_metadata, '^\s*\{')
            THEN telemetry_metadata END AS payload,
        make_timestamp(epoch_us(created_at))::DATE AS ticket_day
    FROM raw_support_tickets
)
