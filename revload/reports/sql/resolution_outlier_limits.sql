-- uses: parsed_tickets
WITH RECURSIVE timed AS (
    SELECT priority_class, resolution_time_hours AS hours, ln(resolution_time_hours) AS x
    FROM parsed_tickets
    WHERE resolution_time_hours > 0
),
passes (priority_class, low, high) AS (
    SELECT priority_class, min(hours), max(hours) FROM timed GROUP BY priority_class
    UNION
    SELECT priority_class, min(hours), max(hours)
    FROM (
        SELECT priority_class, hours
        FROM timed
        JOIN passes USING (priority_class)
        WHERE hours BETWEEN low AND high AND low < high
        WINDOW kept AS (PARTITION BY priority_class)
        QUALIFY abs(x - avg(x) OVER kept) <= 3.000000001 * stddev_pop(x) OVER kept
    )
    GROUP BY priority_class
)
SELECT priority_class, count(*) AS tickets,
    count(*) FILTER (hours NOT BETWEEN low_hours AND high_hours) AS outliers,
    low_hours, high_hours,
    sum(if(hours BETWEEN low_hours AND high_hours, 0, hours))::DECIMAL(20, 2) AS outlier_hours
FROM timed
JOIN (
    SELECT priority_class, max(low) AS low_hours, min(high) AS high_hours FROM passes GROUP BY ALL
) USING (priority_class)
GROUP BY priority_class, low_hours, high_hours
