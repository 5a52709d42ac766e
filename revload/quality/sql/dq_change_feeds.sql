WITH changes AS (
    SELECT 'company_updates' AS feed, company_id AS id, change_id, changed_at,
        make_timestamp(epoch_us(created_at))::DATE AS dated,
        company_id NOT IN (SELECT company_id FROM raw_companies) AS is_new
    FROM company_updates
    UNION ALL
    SELECT 'subscription_updates', subscription_id, change_id, changed_at, start_date,
        subscription_id NOT IN (SELECT subscription_id FROM raw_subscriptions)
    FROM subscription_updates
    UNION ALL
    SELECT 'ticket_updates', ticket_id, change_id, changed_at,
        make_timestamp(epoch_us(created_at))::DATE,
        ticket_id NOT IN (SELECT ticket_id FROM raw_support_tickets)
    FROM ticket_updates
)
SELECT feed, count(id) AS row_count, count(id) - count(DISTINCT change_id) AS resent_rows,
    count(DISTINCT id) AS records,
    count(DISTINCT id) FILTER (is_new) AS new_records,
    count(DISTINCT id) FILTER (is_new AND is_newest AND dated <= DATE '2026-06-30')
        AS backdated_records,
    count(DISTINCT id) FILTER (is_newest AND NOT is_last) AS out_of_order_records
FROM (VALUES ('company_updates'), ('subscription_updates'), ('ticket_updates')) AS feeds (feed)
LEFT JOIN (
    SELECT *,
        change_id = max(change_id) OVER (PARTITION BY feed, id) AS is_newest,
        changed_at = max(changed_at) OVER (PARTITION BY feed, id) AS is_last
    FROM changes
) USING (feed)
GROUP BY feed
