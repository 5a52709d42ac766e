-- uses: covering_rows
WITH priced AS (
    SELECT * FROM covering_rows WHERE plan_name IS NOT NULL AND monthly_amount IS NOT NULL
),
moves AS (
    SELECT ended.plan_name AS from_plan, begun.plan_name AS to_plan,
        begun.monthly_amount::DECIMAL(21, 2) - ended.monthly_amount AS change
    FROM priced AS ended
    JOIN priced AS begun
        ON begun.company_id = ended.company_id AND begun.start_date = ended.end_date + 1
    QUALIFY row_number() OVER (
        PARTITION BY begun.company_id, begun.start_date
        ORDER BY ended.monthly_amount DESC, from_plan, begun.monthly_amount DESC, to_plan
    ) = 1
)
SELECT from_plan, to_plan, count(*) AS transitions,
    count(*) FILTER (change > 0) AS upgrades,
    count(*) FILTER (change < 0) AS downgrades,
    sum(change)::DECIMAL(21, 2) AS mrr_change
FROM moves
GROUP BY from_plan, to_plan
