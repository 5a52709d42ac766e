-- uses: parsed_tickets
SELECT
    CASE grouping(browser, os)
        WHEN 0 THEN 'both' WHEN 1 THEN 'browser' WHEN 2 THEN 'os' ELSE 'total'
    END AS level,
    browser, os,
    count(*) AS tickets,
    count(*) FILTER (priority_class = 'High') AS priority_tickets,
    count(DISTINCT company_id) AS companies,
    sum(1 + coalesce(resolution_time_hours, 0))::DECIMAL(23, 2) AS support_load,
    avg(resolution_time_hours) AS mean_hours
FROM parsed_tickets
GROUP BY CUBE (browser, os)
HAVING count(*) > 0
