-- replaces raw_companies: repaired_companies
-- replaces raw_subscriptions: repaired_subscriptions
-- replaces raw_support_tickets: repaired_tickets
-- uses: gold_company_monthly_metrics
SELECT * FROM gold_company_monthly_metrics
