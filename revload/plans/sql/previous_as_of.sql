-- The month end before the day of the dumps.
SELECT DATE '2026-05-31' AS day
