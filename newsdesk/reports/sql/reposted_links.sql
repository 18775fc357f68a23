WITH posts AS (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY date, id) = 1 AS is_first
    FROM (SELECT *, unnest(list_distinct(links)) AS link FROM headlines)
)
SELECT link, count(*) AS n_posts, count(DISTINCT account) AS n_accounts,
       count(DISTINCT headline) AS n_wordings, min(id) FILTER (is_first) AS first_id,
       min(likes) FILTER (is_first) AS first_likes,
       avg(likes) FILTER (NOT is_first) AS later_mean_likes
FROM posts
GROUP BY link
HAVING count(*) > 1
