WITH stopped AS (
    SELECT line_id, lines.cycle_no, lines.account, id, CASE
        WHEN id IS NULL THEN 'rejected'
        WHEN polled IS NOT TRUE THEN 'unpolled'
        WHEN date < since THEN 'before_mark'
        WHEN id IN (SELECT id FROM headlines) THEN 'known' END AS stop
    FROM landed_posts lines
    LEFT JOIN ({{plan_accounts}}) USING (account)
    LEFT JOIN ({{parse_landed_posts}}) USING (line_id)
), judged AS (
    SELECT account, coalesce(stop, if(row_number() OVER landing = 1, 'added', 'known')) AS fate
    FROM stopped
    WINDOW landing AS (PARTITION BY id, stop ORDER BY cycle_no, line_id)
)
SELECT account, count(*) AS n_lines,
       count(*) FILTER (fate = 'rejected') AS n_rejected,
       count(*) FILTER (fate = 'unpolled') AS n_unpolled,
       count(*) FILTER (fate = 'before_mark') AS n_before_mark,
       count(*) FILTER (fate = 'known') AS n_known,
       count(*) FILTER (fate = 'added') AS n_added
FROM judged
GROUP BY account
