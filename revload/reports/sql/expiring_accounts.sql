-- uses: covering_rows, paying_year
SELECT company_id, last_day, last_day - DATE '2026-06-30' AS days_left, mrr, support_load,
    greatest(support_load / (0.30 * mrr) - 1, 0) AS needed_uplift
FROM (SELECT company_id, max(last_day) AS last_day FROM covering_rows GROUP BY company_id)
JOIN paying_year USING (company_id)
WHERE last_day BETWEEN DATE '2026-06-30' AND DATE '2026-06-30' + 90
