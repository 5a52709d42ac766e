-- uses: industry_ratio_by_basis
SELECT ratio_rank, industry, expense_ratio
FROM industry_ratio_by_basis
WHERE basis = 'loaded' AND ratio_rank <= 5
