SELECT conversation_id, count(*) AS n_posts, min(date) AS first_date, max(date) AS last_date,
       sum(coalesce(like_count, 0))::BIGINT AS total_likes, bool_or(id = conversation_id) AS has_root
FROM (FROM fetched_posts
      QUALIFY row_number() OVER (
          PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, feed_pos DESC) = 1)
WHERE id IS NOT NULL AND conversation_id IS NOT NULL
GROUP BY conversation_id
HAVING count(*) > 1
