SELECT subscription_id, company_id, plan_name, monthly_amount, status, start_date, end_date
FROM raw_subscriptions
