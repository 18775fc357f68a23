-- The rows of `posts` with `plain`, the text before markers are deleted, and `headline`.
SELECT *,
       array_to_string(list_filter(
           regexp_split_to_array(
               regexp_replace(
                   regexp_replace(
                       rendered_content,
                       '(?i)(?:https?://|www\.)[^\s\v]+|[a-z0-9][a-z0-9.-]*\.[a-z]{2,}/[^\s\v]*',
                       '', 'g'),
                   '@[A-Za-z0-9_]+', '', 'g'),
               '[\s\v\p{Z}]+'),
           lambda word: word NOT IN ('', 'RT', 'FAV')
                        AND NOT regexp_full_match(word, '[:;=]-?[)(DPpOo/]+')), ' ') AS plain,
       regexp_replace(plain, '(?i)\[[^\]]*\]|liveblog|live|breaking|premium|[|]', '', 'g')
           AS headline
FROM posts
