-- uses: silver_companies
WITH changes AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS day FROM company_updates
),
states AS (
    SELECT company_id, company_name, industry, NULL::DATE AS valid_from FROM silver_companies
    UNION ALL
    SELECT days.company_id, company_name, industry, days.day
    FROM (SELECT DISTINCT company_id, day FROM changes) AS days
    JOIN changes ON changes.company_id = days.company_id AND changes.day <= days.day
    QUALIFY row_number() OVER (PARTITION BY days.company_id, days.day ORDER BY change_id DESC) = 1
)
SELECT *,
    lead(valid_from) OVER (PARTITION BY company_id ORDER BY valid_from NULLS FIRST) - 1 AS valid_to
FROM (
    SELECT * FROM states
    QUALIFY [company_name, industry] IS DISTINCT FROM
        lag([company_name, industry]) OVER (PARTITION BY company_id ORDER BY valid_from NULLS FIRST)
)
