-- The day through which a subscription without an end runs.
SELECT DATE '2026-06-30' AS day
