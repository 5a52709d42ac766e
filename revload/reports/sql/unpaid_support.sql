-- uses: fact
SELECT company_id,
    CASE
        WHEN first_paid IS NULL THEN 'never_paid'
        WHEN metric_month < first_paid THEN 'before_first_payment'
        ELSE 'lapsed'
    END AS stage,
    industry,
    count(*) AS unpaid_months,
    sum(effort)::DECIMAL(33, 2) AS support_load,
    sum(priority_tickets)::BIGINT AS priority_tickets,
    max(metric_month) AS last_month
FROM fact
WHERE elapsed AND mrr <= 0 AND effort <> 0
GROUP BY company_id, stage, industry
