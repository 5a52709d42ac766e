-- uses: parsed_tickets
SELECT ticket_month, priority_class, tickets,
    hours[(tickets * 50 + 99) // 100] AS p50_hours,
    hours[(tickets * 90 + 99) // 100] AS p90_hours,
    hours[(tickets * 99 + 99) // 100] AS p99_hours,
    hours[tickets] AS max_hours
FROM (
    SELECT ticket_month, priority_class, count(*) AS tickets,
        list_sort(list(resolution_time_hours)) AS hours
    FROM parsed_tickets
    WHERE ticket_month IS NOT NULL AND resolution_time_hours > 0
    GROUP BY ticket_month, priority_class
)
