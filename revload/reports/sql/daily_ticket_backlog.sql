-- uses: parsed_tickets
WITH movements AS (
    SELECT priority_class, ticket_day AS backlog_date, 1 AS step FROM parsed_tickets
    UNION ALL
    SELECT priority_class,
        make_timestamp(
            epoch_us(created_at) + (greatest(resolution_time_hours, 0) * 100)::BIGINT * 36000000
        )::DATE,
        -1
    FROM parsed_tickets
    WHERE resolution_time_hours IS NOT NULL
)
SELECT priority_class, backlog_date,
    count(*) FILTER (step = 1) AS opened,
    count(*) FILTER (step = -1) AS closed,
    sum(sum(step)) OVER (PARTITION BY priority_class ORDER BY backlog_date)::BIGINT AS backlog
FROM movements
WHERE backlog_date <= DATE '2026-06-30'
GROUP BY priority_class, backlog_date
