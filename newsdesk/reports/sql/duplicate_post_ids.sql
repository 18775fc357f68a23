SELECT cycle_no, id, count(*) AS n_rows, count(DISTINCT fetch_id) AS n_fetches,
       count(DISTINCT account) AS n_accounts, count(DISTINCT rendered_content) AS n_texts
FROM fetched_posts
WHERE id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
