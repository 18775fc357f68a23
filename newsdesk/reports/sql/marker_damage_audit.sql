WITH posts AS (FROM fetched_posts WHERE id IS NOT NULL)
SELECT word, regexp_replace(word, '(?i)liveblog|live|breaking|premium', '', 'g') AS remainder,
       count(DISTINCT id) AS n_posts, count(DISTINCT account) AS n_accounts
FROM (SELECT id, account, unnest(regexp_extract_all(plain, '\p{L}+')) AS word
      FROM ({{cleaned_posts}}))
WHERE remainder NOT IN ('', word)
GROUP BY word
