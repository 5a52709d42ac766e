-- uses: silver_companies
SELECT industry, count(*) AS companies,
    first(industry) OVER (PARTITION BY lower(trim(industry, ' ')) ORDER BY count(*) DESC, industry)
        AS usual_label
FROM silver_companies
GROUP BY industry
QUALIFY industry <> usual_label
