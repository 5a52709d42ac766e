-- Every company in every calendar month, before any spike rule is applied.
-- uses: silver_companies, silver_calendar, company_mrr_by_month, parsed_tickets
SELECT company_id, company_name, industry, metric_month,
    coalesce(mrr, 0)::DECIMAL(20, 2) AS mrr,
    coalesce(high, 0) AS high,
    coalesce(unrated, 0) AS unrated,
    coalesce(effort, 0)::DECIMAL(23, 2) AS support_load_score
FROM (
    SELECT *, unnest((SELECT list(months) FROM silver_calendar)) AS metric_month
    FROM silver_companies
)
LEFT JOIN company_mrr_by_month USING (company_id, metric_month)
LEFT JOIN (
    SELECT company_id, ticket_month AS metric_month,
        count(*) FILTER (priority_class = 'High') AS high,
        count(*) FILTER (priority IS NULL) AS unrated,
        count(ticket_id) + coalesce(sum(resolution_time_hours), 0) AS effort
    FROM parsed_tickets
    GROUP BY ALL
) USING (company_id, metric_month)
