WITH flagged AS (
    SELECT account, date,
           date > lag(date) OVER (PARTITION BY account ORDER BY date) + INTERVAL 10 MINUTES AS opens
    FROM headlines
)
SELECT account, min(date) AS first_date, max(date) AS last_date, count(*) AS n_headlines
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY date) AS burst
      FROM flagged)
GROUP BY account, burst
HAVING count(*) > 1
