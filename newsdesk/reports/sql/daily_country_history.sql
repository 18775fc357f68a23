WITH daily AS (
    SELECT timezone('Europe/Brussels', date)::DATE AS day, country,
           count(*) AS n_headlines, count(DISTINCT account) AS n_accounts
    FROM headlines JOIN outlets USING (account)
    GROUP BY ALL
)
SELECT *, (SELECT sum(n_headlines)::BIGINT FROM daily e
           WHERE e.country = d.country AND e.day BETWEEN d.day - 6 AND d.day) AS n_last_7_days
FROM daily d
