SELECT 1 AS stage_no, date::DATE AS day, country, count(*) AS n_headlines
FROM headlines JOIN outlets USING (account)
WHERE date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY ALL
UNION ALL
SELECT 2, date::DATE, country, count(*)
FROM headlines JOIN ({{upsert_outlet_lists}}) USING (account)
GROUP BY ALL
