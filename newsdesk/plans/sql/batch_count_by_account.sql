SELECT account, count(id) AS n_added
FROM ({{plan_accounts}}) LEFT JOIN ({{ingest_increment}}) USING (account)
WHERE polled
GROUP BY account
