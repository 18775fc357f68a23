SELECT account, id, max(date) AS date, count(DISTINCT fetch_id) AS n_fetches,
       if(max(date) < since, 'older_than_mark', 'behind_stale_post') AS reason
FROM fetched_posts
JOIN ({{latest_per_account}}) USING (account)
ANTI JOIN ({{take_until_stale}}) USING (account, id)
WHERE date IS NOT NULL AND id NOT IN (SELECT id FROM headlines)
GROUP BY account, id, since
