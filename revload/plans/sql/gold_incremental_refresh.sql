-- The fact built anew, a month later, from the merged tables.
-- replaces as_of: refresh_as_of
-- replaces raw_companies: upsert_companies
-- replaces raw_subscriptions: upsert_subscriptions
-- replaces raw_support_tickets: merged_raw_tickets
-- uses: gold_company_monthly_metrics
SELECT * FROM gold_company_monthly_metrics
