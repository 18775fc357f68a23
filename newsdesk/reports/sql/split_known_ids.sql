SELECT DISTINCT fetch_id, feed_pos, id,
       CASE WHEN id IS NULL THEN 'no_id' WHEN h.account IS NULL THEN 'new' ELSE 'known' END AS status,
       h.account AS stored_account
FROM fetched_posts LEFT JOIN headlines h USING (id)
