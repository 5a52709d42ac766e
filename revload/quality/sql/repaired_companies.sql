-- uses: silver_companies, dq_industry_labels
SELECT company_id, company_name, created_at, coalesce(usual_label, industry) AS industry
FROM silver_companies
LEFT JOIN dq_industry_labels USING (industry)
