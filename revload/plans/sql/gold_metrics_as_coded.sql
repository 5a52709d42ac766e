-- uses: company_months
SELECT company_id, company_name, industry, metric_month, mrr, urgent AS priority_tickets,
    support_load_score,
    CASE WHEN base > 0 THEN (urgent - base) / base * 100 ELSE 0 END AS high_priority_mom_pct_spike,
    base > 0 AND urgent > 3 * base AS high_priority_mom_spike_flag
FROM (
    SELECT *, high + unrated AS urgent,
        lag(high + unrated, 1, 0) OVER (PARTITION BY company_id ORDER BY metric_month) AS base
    FROM company_months
)
WHERE urgent >= base
