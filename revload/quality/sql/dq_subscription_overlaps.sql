-- uses: covering_rows
SELECT * FROM (
    SELECT subscription_id, company_id, plan_name, start_date, end_date, (
        SELECT count(*) - 1 FROM covering_rows AS other
        WHERE other.company_id = own.company_id
            AND other.plan_name IS NOT DISTINCT FROM own.plan_name
            AND other.start_date <= own.last_day AND own.start_date <= other.last_day
    ) AS overlapping_rows
    FROM covering_rows AS own
)
WHERE overlapping_rows > 0
