SELECT DISTINCT fetch_id, feed_pos, account, id, date
FROM fetched_posts LEFT JOIN ({{latest_per_account}}) USING (account)
WHERE date IS NOT NULL
QUALIFY bool_and(date >= coalesce(since, TIMESTAMPTZ '1900-01-01 00:00:00+00'))
        OVER (PARTITION BY account, fetch_id ORDER BY feed_pos)
