WITH posts AS (FROM fetched_posts WHERE id IS NOT NULL AND rendered_content IS NOT NULL)
SELECT id, count(DISTINCT headline) AS n_versions,
       first(headline ORDER BY fetched_at, fetch_id, feed_pos) AS first_headline,
       last(headline ORDER BY fetched_at, fetch_id, feed_pos) AS last_headline,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ({{cleaned_posts}})
GROUP BY id
HAVING n_versions > 1
