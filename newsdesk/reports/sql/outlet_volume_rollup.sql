SELECT (3 - grouping(country) - grouping(category) - grouping(importance))::INT AS depth,
       country, category, importance, count(DISTINCT account) AS n_outlets,
       count(DISTINCT account) FILTER (id IS NOT NULL) AS n_active, count(id) AS n_headlines
FROM outlets LEFT JOIN headlines USING (account)
GROUP BY ROLLUP (country, category, importance)
