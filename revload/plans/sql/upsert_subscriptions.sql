-- uses: silver_subscriptions
SELECT *, NULL::BIGINT AS last_change_id
FROM silver_subscriptions
ANTI JOIN subscription_updates USING (subscription_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at), change_id
FROM subscription_updates
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY change_id DESC) = 1
