WITH sightings AS (
    SELECT line_id, row_number() OVER (PARTITION BY id ORDER BY cycle_no, line_id) AS nth
    FROM ({{parse_landed_posts}})
)
SELECT cycle_no, account, count(*) AS n_lines, count(*) - count(nth) AS n_rejected,
       count(*) FILTER (nth = 1) AS n_first, count(*) FILTER (nth > 1) AS n_repeats
FROM landed_posts LEFT JOIN sightings USING (line_id)
GROUP BY ALL
