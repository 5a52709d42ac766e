-- uses: company_support_metrics
SELECT own.company_id, own.ticket_month,
    coalesce(earlier.priority_tickets, 0) AS previous_tickets,
    own.priority_tickets,
    (own.priority_tickets - previous_tickets) / nullif(previous_tickets, 0) * 100 AS pct_change
FROM company_support_metrics AS own
LEFT JOIN company_support_metrics AS earlier ON earlier.company_id = own.company_id
    AND earlier.ticket_month + INTERVAL 1 MONTH = own.ticket_month
WHERE own.priority_tickets > 3 * previous_tickets
