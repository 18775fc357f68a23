WITH lists AS ({{scan_csv_tree}})
SELECT outlet, outlet_id, account, category, importance, country
FROM lists
WHERE path NOT IN (
        SELECT path FROM lists WHERE (outlet || account || category || importance || country) IS NULL)
  AND path NOT IN (SELECT path FROM lists GROUP BY path, account HAVING count(*) > 1)
QUALIFY row_number() OVER (PARTITION BY account ORDER BY path) = 1
