-- The subscription rows that are in force for some company on some day.
SELECT *, coalesce(end_date, DATE 'infinity') AS last_day
FROM raw_subscriptions
WHERE company_id IS NOT NULL AND start_date <= coalesce(end_date, DATE 'infinity')
