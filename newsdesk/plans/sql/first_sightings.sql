-- The first line of each id in `admitted`, as a stored row.
WITH posts AS (
    FROM admitted QUALIFY row_number() OVER (PARTITION BY id ORDER BY cycle_no, line_id) = 1
)
FROM ({{stored_rows}})
