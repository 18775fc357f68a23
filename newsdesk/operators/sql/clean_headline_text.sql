WITH posts AS (FROM fetched_posts)
SELECT fetch_id, feed_pos, id, headline
FROM ({{cleaned_posts}})
