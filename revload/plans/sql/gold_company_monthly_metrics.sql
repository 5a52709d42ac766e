-- uses: company_months
SELECT company_id, company_name, industry, metric_month, mrr, high AS priority_tickets,
    support_load_score,
    CASE WHEN base > 0 THEN (high - base) / base * 100 WHEN high = 0 THEN 0 END
        AS high_priority_mom_pct_spike,
    high > 3 * base AS high_priority_mom_spike_flag
FROM (
    SELECT *, lag(high, 1, 0) OVER (PARTITION BY company_id ORDER BY metric_month) AS base
    FROM company_months
)
