-- replaces raw_subscriptions: distinct_subscriptions
-- replaces raw_support_tickets: distinct_tickets
-- uses: company_months
SELECT * FROM company_months
