-- The last day of the change feeds.
SELECT DATE '2026-07-31' AS day
