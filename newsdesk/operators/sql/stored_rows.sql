-- The rows of `posts` in the 18 stored columns.
WITH texts AS (
    SELECT id, account, url, date, headline, tcooutlinks AS links, coalesce(media, 'null') AS media,
           reply_count AS replies, retweet_count AS retweets, like_count AS likes,
           quote_count AS quotes
    FROM ({{cleaned_posts}})
)
FROM ({{tagged_texts}})
