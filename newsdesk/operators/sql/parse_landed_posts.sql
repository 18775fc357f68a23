SELECT line_id, cycle_no, account,
       try_cast(post ->> 'id' AS BIGINT) AS id,
       post ->> 'url' AS url,
       try_cast(post ->> 'date' AS TIMESTAMPTZ) AS date,
       post ->> 'renderedContent' AS rendered_content,
       CASE WHEN json_type(post, '$.tcooutlinks') = 'ARRAY'
            THEN post ->> '$.tcooutlinks[*]' END AS tcooutlinks,
       try_cast(post ->> 'conversationId' AS BIGINT) AS conversation_id,
       nullif(json_extract(post, '$.media')::VARCHAR, 'null') AS media,
       try_cast(post ->> 'replyCount' AS INT) AS reply_count,
       try_cast(post ->> 'retweetCount' AS INT) AS retweet_count,
       try_cast(post ->> 'likeCount' AS INT) AS like_count,
       try_cast(post ->> 'quoteCount' AS INT) AS quote_count
FROM ({{judged_lines}})
WHERE reason IS NULL
