-- `store` holds the whole store as it stands after each step.
WITH RECURSIVE posts AS MATERIALIZED ({{parse_landed_posts}}),
cycles AS (
    SELECT cycle_no, max(fetched_at)::DATE AS day, row_number() OVER (ORDER BY cycle_no) AS step
    FROM landed_posts
    GROUP BY cycle_no
), store AS (
    SELECT 0::BIGINT AS step, id, account, date, false AS is_new FROM headlines
    UNION ALL (
        WITH before AS (FROM store WHERE step < (SELECT count(*) FROM cycles))
        SELECT step + 1, id, account, date, false FROM before
        UNION ALL
        SELECT step, id, account, date, true
        FROM posts
        JOIN cycles USING (cycle_no)
        JOIN (SELECT step + 1 AS step, account, max(date) AS since FROM before GROUP BY ALL)
            USING (step, account)
        WHERE date >= since AND id NOT IN (SELECT id FROM before)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
    )
), totals AS (
    SELECT step, count(*) FILTER (is_new) AS n_added FROM store GROUP BY step
)
SELECT cycle_no, country, day, count(*) AS n_headlines, n_added
FROM store JOIN cycles USING (step) JOIN totals USING (step) JOIN outlets USING (account)
WHERE date::DATE = day
GROUP BY ALL
