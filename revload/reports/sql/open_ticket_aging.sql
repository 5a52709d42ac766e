-- uses: parsed_tickets, silver_companies
SELECT industry,
    CASE
        WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+'
    END AS age_band,
    count(*) AS open_tickets,
    count(DISTINCT company_id) AS companies,
    max(age)::INTEGER AS oldest_days
FROM (
    SELECT DISTINCT ticket_id, company_id, created_at, DATE '2026-06-30' - ticket_day AS age
    FROM parsed_tickets
    WHERE lower(status) = 'open'
        AND ticket_id NOT IN (SELECT ticket_id FROM parsed_tickets WHERE lower(status) = 'solved')
)
JOIN silver_companies USING (company_id)
WHERE age >= 0
GROUP BY industry, age_band
