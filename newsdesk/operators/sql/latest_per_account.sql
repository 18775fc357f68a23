SELECT account, max(date) AS since
FROM headlines
GROUP BY account
