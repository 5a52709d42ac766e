-- uses: paying_year
SELECT threshold,
    (SELECT count(*) FROM paying_year) AS companies,
    (SELECT count(*) FROM paying_year WHERE support_load > threshold * mrr) AS toxic_companies,
    (SELECT sum(if(support_load > threshold * mrr, mrr, 0)) / sum(mrr) FROM paying_year)
        AS mrr_share,
    (
        SELECT sum(if(support_load > threshold * mrr, support_load, 0))
            / nullif(sum(support_load), 0)
        FROM paying_year
    ) AS load_share
FROM (SELECT (unnest(range(1, 11)) * 0.1)::DECIMAL(3, 2) AS threshold)
