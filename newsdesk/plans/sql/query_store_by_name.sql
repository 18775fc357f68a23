WITH stored AS (
    SELECT account, date, ['opened', 'loaded', 'compacted'] AS stages FROM headlines
    UNION ALL
    SELECT account, date, ['loaded', 'compacted'] FROM ({{ingest_increment}})
)
SELECT stage, date::DATE AS day, country, count(*) AS n_headlines
FROM (SELECT account, date, unnest(stages) AS stage FROM stored) JOIN outlets USING (account)
GROUP BY ALL
