SELECT id, min(fetched_at) OVER so_far AS first_fetched_at, fetched_at AS last_fetched_at,
       reply_count AS replies, retweet_count AS retweets, like_count AS likes, quote_count AS quotes,
       like_count::BIGINT - first_value(like_count) OVER so_far AS likes_gained
FROM fetched_posts
WHERE id IS NOT NULL
WINDOW so_far AS (PARTITION BY id ORDER BY fetched_at, fetch_id, feed_pos)
QUALIFY lead(fetch_id) OVER so_far IS NULL
