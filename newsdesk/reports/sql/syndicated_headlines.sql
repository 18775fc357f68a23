WITH texts AS (
    SELECT id, account, date, array_to_string(runs, ' ') AS text
    FROM (SELECT *, regexp_extract_all(headline, '[\p{L}\p{N}]+') AS runs FROM headlines)
    WHERE len(runs) >= 4
)
SELECT lowered AS wording, count(*) AS n_headlines, count(DISTINCT account) AS n_accounts,
       first(id ORDER BY date, id) AS first_id, first(account ORDER BY date, id) AS first_account,
       min(date) AS first_date, max(date) AS last_date
FROM ({{lowered_texts}})
GROUP BY lowered
HAVING n_accounts > 1
