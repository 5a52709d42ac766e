-- uses: parsed_tickets, silver_companies
WITH years AS (
    SELECT industry,
        count(DISTINCT company_id) FILTER (NOT recent) AS companies_before,
        count(DISTINCT company_id) FILTER (recent) AS companies,
        count(*) FILTER (NOT recent) AS tickets_before,
        count(*) FILTER (recent) AS tickets,
        coalesce(sum(effort) FILTER (NOT recent), 0)::DECIMAL(33, 2) AS prior_load,
        coalesce(sum(effort) FILTER (recent), 0)::DECIMAL(33, 2) AS support_load
    FROM (
        SELECT company_id, ticket_month >= DATE '2025-07-01' AS recent,
            1 + coalesce(resolution_time_hours, 0) AS effort
        FROM parsed_tickets
        WHERE ticket_month BETWEEN DATE '2024-07-01' AND DATE '2026-06-01'
    )
    JOIN silver_companies USING (company_id)
    GROUP BY industry
)
SELECT industry, prior_load, support_load,
    (companies - companies_before) * old_frequency * old_effort AS from_companies,
    (tickets - companies * old_frequency) * old_effort AS from_frequency,
    support_load - tickets * old_effort AS from_effort
FROM (
    SELECT *,
        tickets_before / nullif(companies_before, 0) AS old_frequency,
        prior_load / nullif(tickets_before, 0) AS old_effort
    FROM years
)
