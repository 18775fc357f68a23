-- Every landed line with the reason for rejecting it, null for a good one.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT'
                   THEN payload::JSON END END AS post
    FROM landed_posts
)
SELECT *, CASE
    WHEN post IS NULL THEN 'bad_json'
    WHEN NOT list_has_all(json_keys(post), [
        'id', 'url', 'date', 'renderedContent', 'tcooutlinks', 'conversationId', 'media',
        'replyCount', 'retweetCount', 'likeCount', 'quoteCount']) THEN 'missing_key'
    WHEN try_cast(post ->> 'date' AS TIMESTAMPTZ) IS NULL OR NOT regexp_full_match(
        post ->> 'date', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN 'bad_date'
    WHEN 'NULL' IN (json_type(post, '$.id'), json_type(post, '$.url'),
                    json_type(post, '$.renderedContent')) THEN 'null_required'
    WHEN json_type(post, '$.url') <> 'VARCHAR'
        OR json_type(post, '$.renderedContent') <> 'VARCHAR'
        OR json_type(post, '$.tcooutlinks') NOT IN ('ARRAY', 'NULL')
        OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(post, '$.tcooutlinks[*]'))
        OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(post, [
            '$.id', '$.conversationId',
            '$.replyCount', '$.retweetCount', '$.likeCount', '$.quoteCount']))
        OR list_bool_or([v IS NOT NULL AND try_cast(v AS BIGINT) IS NULL
                         FOR v IN (post ->> ['$.id', '$.conversationId'])])
        OR list_bool_or([v IS NOT NULL AND try_cast(v AS INT) IS NULL FOR v IN (post ->> [
            '$.replyCount', '$.retweetCount', '$.likeCount', '$.quoteCount'])])
        THEN 'bad_type'
    END AS reason
FROM objects
