WITH flagged AS (
    SELECT *, coalesce(date > lag(date) OVER in_order + INTERVAL 48 HOURS, true) AS opens
    FROM ({{mentions}})
    WINDOW in_order AS (PARTITION BY kind, lemma ORDER BY date, id)
), assigned AS (
    SELECT *, max(if(opens, date, NULL)) OVER in_order AS first_date,
           last_value(if(opens, account, NULL) IGNORE NULLS) OVER in_order AS first_account
    FROM flagged
    WINDOW in_order AS (PARTITION BY kind, lemma ORDER BY date, id)
)
SELECT kind, lemma, first_date, max(date) AS last_date, count(*) AS n_headlines,
       count(DISTINCT account) AS n_accounts, first_account,
       (epoch_us(min(date) FILTER (account <> first_account)) - epoch_us(first_date)) // 1000000
           AS lead_seconds
FROM assigned
GROUP BY kind, lemma, first_date, first_account
HAVING n_accounts > 1
