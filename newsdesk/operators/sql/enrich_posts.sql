WITH posts AS (FROM fetched_posts)
FROM ({{stored_rows}})
