-- uses: dq_orphan_references
SELECT s.* REPLACE (coalesce(likely_company_id, s.company_id) AS company_id)
FROM (
    SELECT * FROM raw_subscriptions
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id
        ORDER BY end_date, company_id, plan_name, monthly_amount, status, start_date
    ) = 1
) AS s
LEFT JOIN dq_orphan_references AS orphans ON orphans.company_id = s.company_id
