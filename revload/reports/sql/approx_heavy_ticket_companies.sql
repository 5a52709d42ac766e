SELECT company_id, count(*) AS estimated_tickets, sum(count(*)) OVER ()::BIGINT AS total_tickets
FROM raw_support_tickets
WHERE company_id IS NOT NULL
GROUP BY company_id
QUALIFY estimated_tickets * 1000 >= total_tickets
