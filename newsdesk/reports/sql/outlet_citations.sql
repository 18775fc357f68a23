WITH posts AS (
    SELECT id, account,
           regexp_replace(
               rendered_content,
               '(?i)(?:https?://|www\.)[^\s\v]+|[a-z0-9][a-z0-9.-]*\.[a-z]{2,}/[^\s\v]*', '', 'g')
               AS text
    FROM fetched_posts WHERE id IS NOT NULL AND rendered_content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, feed_pos) = 1
), pieces AS (
    SELECT *, string_split(text, '@') AS parts, unnest(range(2, len(parts) + 1)) AS n FROM posts
), pairs AS (
    SELECT account, regexp_extract(parts[n], '^\w+') AS cited_account, count(DISTINCT id) AS n_posts,
           count(*) FILTER (n = 2 AND parts[1] = 'RT ') AS n_reposts
    FROM pieces
    WHERE NOT regexp_matches(parts[n - 1], '\w$') AND cited_account NOT IN ('', account)
    GROUP BY ALL
)
SELECT p.account, p.cited_account, own.country, cited.country AS cited_country,
       p.n_posts, p.n_reposts, coalesce(back.n_posts, 0) AS n_posts_back
FROM pairs p
LEFT JOIN pairs back ON back.account = p.cited_account AND back.cited_account = p.account
LEFT JOIN outlets own ON own.account = p.account
LEFT JOIN outlets cited ON cited.account = p.cited_account
