-- uses: gold_company_monthly_metrics, gold_incremental_refresh
SELECT company_id, metric_month,
    (coalesce(n.mrr, 0) - coalesce(o.mrr, 0))::DECIMAL(21, 2) AS mrr_change,
    coalesce(n.priority_tickets, 0) - coalesce(o.priority_tickets, 0) AS priority_tickets_change,
    (coalesce(n.support_load_score, 0) - coalesce(o.support_load_score, 0))::DECIMAL(24, 2)
        AS load_change,
    coalesce(o.high_priority_mom_spike_flag, false) AS old_flag,
    coalesce(n.high_priority_mom_spike_flag, false) AS new_flag
FROM gold_company_monthly_metrics AS o
FULL JOIN gold_incremental_refresh AS n USING (company_id, metric_month)
WHERE metric_month <= DATE '2026-06-01'
    AND (mrr_change <> 0 OR priority_tickets_change <> 0 OR load_change <> 0
        OR old_flag <> new_flag)
