SELECT * FROM (
    SELECT subscription_id, company_id,
        unnest([
            if(lower(status) = 'cancelled' AND end_date IS NULL, 'cancelled_without_end', NULL),
            if(lower(status) = 'active' AND end_date < DATE '2026-06-30', 'active_but_ended', NULL),
            if(lower(status) IN ('active', 'cancelled'), NULL, 'unknown_status'),
            if(start_date IS NULL, 'no_start', NULL),
            if(end_date < start_date, 'end_before_start', NULL),
            if(start_date > DATE '2026-06-30', 'starts_in_future', NULL)
        ]) AS issue,
        status, start_date, end_date, monthly_amount
    FROM raw_subscriptions
)
WHERE issue IS NOT NULL
