SELECT DISTINCT fetch_id, feed_pos, account, id,
       list_where(['id', 'url', 'date', 'rendered_content'],
                  [id IS NULL, url IS NULL, date IS NULL, rendered_content IS NULL]) AS missing
FROM fetched_posts
WHERE len(missing) > 0
