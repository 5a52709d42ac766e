-- Every subscription row with the months it bills.
-- uses: as_of
SELECT *,
    coalesce(monthly_amount, 0) AS amount,
    date_trunc('month', start_date)::DATE AS start_month,
    date_trunc('month', coalesce(end_date, (SELECT day FROM as_of)))::DATE AS end_month
FROM raw_subscriptions
