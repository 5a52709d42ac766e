-- The help-desk dump without exact repeats.
SELECT DISTINCT * FROM raw_support_tickets
