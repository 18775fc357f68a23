WITH texts AS (
    SELECT id, account, date_trunc('week', date)::DATE AS week,
           unnest(regexp_extract_all(' ' || headline, '[^\p{L}\p{N}_]#([\p{L}\p{N}_]+)', 1)) AS text
    FROM headlines
)
SELECT week,
       row_number() OVER (PARTITION BY week ORDER BY count(DISTINCT id) DESC, lowered)::INT
           AS rank_no,
       lowered AS hashtag, count(DISTINCT id) AS n_headlines, count(DISTINCT account) AS n_accounts
FROM ({{lowered_texts}})
GROUP BY week, lowered
QUALIFY rank_no <= 20
