WITH recent AS (
    SELECT m.account, since, fetch_id, if(id IN (SELECT id FROM headlines), NULL, id) AS new_id
    FROM ({{latest_per_account}}) m
    LEFT JOIN fetched_posts f ON f.account = m.account AND date >= since
)
SELECT account, since, count(fetch_id) AS n_fetched, count(DISTINCT new_id) AS n_new,
       (SELECT count(DISTINCT new_id) FROM recent) AS n_new_total
FROM recent
GROUP BY account, since
