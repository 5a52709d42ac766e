-- The billing dump without exact repeats.
SELECT DISTINCT * FROM raw_subscriptions
