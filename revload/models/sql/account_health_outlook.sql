-- uses: fact
WITH RECURSIVE history AS (
    SELECT industry, metric_month,
        CASE WHEN mrr <= 0 THEN 'lapsed' WHEN toxic THEN 'toxic' ELSE 'healthy' END AS state,
        lead(state) OVER (PARTITION BY company_id ORDER BY metric_month) AS next_state
    FROM fact
    WHERE elapsed AND metric_month >= first_paid
),
chances AS (
    SELECT industry, state, next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY industry, state) AS chance
    FROM history
    WHERE next_state IS NOT NULL
    GROUP BY industry, state, next_state
),
outlook (industry, months_ahead, state, companies) AS (
    SELECT industry, 0, state, count(*)::DOUBLE
    FROM history
    WHERE metric_month = DATE '2026-06-01'
    GROUP BY industry, state
    UNION ALL
    SELECT outlook.industry, months_ahead + 1, coalesce(next_state, outlook.state),
        sum(companies * coalesce(chance, 1))
    FROM outlook
    LEFT JOIN chances
        ON chances.industry IS NOT DISTINCT FROM outlook.industry AND chances.state = outlook.state
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT industry, months_ahead, listed AS state,
    sum(if(state = listed, companies, 0)) AS expected_companies
FROM (SELECT *, unnest(['healthy', 'toxic', 'lapsed']) AS listed FROM outlook)
WHERE months_ahead > 0
GROUP BY industry, months_ahead, listed
