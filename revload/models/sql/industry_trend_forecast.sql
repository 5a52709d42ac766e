-- uses: fact
WITH series AS (
    SELECT steps.industry, x, coalesce(sum(mrr), 0) AS mrr, coalesce(sum(effort), 0) AS effort
    FROM (SELECT industry, unnest(range(1, 25)) AS x FROM fact GROUP BY industry) AS steps
    LEFT JOIN fact ON fact.industry IS NOT DISTINCT FROM steps.industry
        AND date_diff('month', DATE '2024-06-01', metric_month) = x
    GROUP BY steps.industry, x
),
lines AS (
    SELECT industry, unnest(range(25, 31)) AS ahead,
        regr_intercept(mrr, x) AS mrr_level, regr_slope(mrr, x) AS mrr_slope,
        regr_intercept(effort, x) AS load_level, regr_slope(effort, x) AS load_slope
    FROM series
    GROUP BY industry
)
SELECT industry, (DATE '2024-06-01' + to_months(ahead::INTEGER))::DATE AS forecast_month,
    greatest(mrr_level + mrr_slope * ahead, 0) AS forecast_mrr,
    greatest(load_level + load_slope * ahead, 0) AS forecast_load,
    forecast_mrr > 0 AND forecast_load > 0.30 * forecast_mrr AS forecast_toxic
FROM lines
