SELECT country, count(*) AS n_headlines
FROM headlines JOIN outlets USING (account)
WHERE date::DATE = DATE '2024-04-08'
GROUP BY country
