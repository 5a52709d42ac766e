-- The fact, with the loaded CSV files in the place of the dumps.
-- replaces raw_companies: bronze_ingest_companies
-- replaces raw_subscriptions: bronze_ingest_subscriptions
-- replaces raw_support_tickets: bronze_ingest_support_tickets
-- uses: gold_company_monthly_metrics
SELECT * FROM gold_company_monthly_metrics
