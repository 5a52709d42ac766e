-- A spell starts on a start date whose eve no row of the company covers.
-- uses: covering_rows
WITH starts AS (
    SELECT DISTINCT company_id, start_date AS spell_start
    FROM covering_rows AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM covering_rows AS other
        WHERE other.company_id = own.company_id
            AND own.start_date - 1 BETWEEN other.start_date AND other.last_day
    )
),
spells AS (
    SELECT starts.company_id, spell_start,
        nullif(max(last_day), DATE 'infinity') AS spell_end,
        count(DISTINCT subscription_id) AS subscriptions
    FROM covering_rows
    ASOF JOIN starts ON covering_rows.company_id = starts.company_id AND start_date >= spell_start
    GROUP BY starts.company_id, spell_start
)
SELECT *,
    (spell_start - lag(spell_end) OVER (PARTITION BY company_id ORDER BY spell_start) - 1)::INTEGER
        AS gap_days
FROM spells
