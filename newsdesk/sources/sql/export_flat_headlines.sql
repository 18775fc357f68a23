WITH lists AS (
    UNPIVOT headlines ON links, locations, persons, organisations, events, groups, places, objects
    INTO NAME name VALUE elements
), flat AS (
    SELECT id, map(list(name), list('{' || array_to_string([
               CASE WHEN e IS NULL THEN 'NULL'
                    WHEN lower(e) IN ('', 'null') OR regexp_matches(e, '[\s\v{},"\\]')
                    THEN '"' || replace(replace(e, '\', '\\'), '"', '\"') || '"'
                    ELSE e END
               FOR e IN elements], ',') || '}')) AS texts
    FROM lists
    GROUP BY id
)
SELECT id, account, url,
       strftime(date, '%Y-%m-%dT%H:%M:%S')
           || if(date = date_trunc('second', date), '', strftime(date, '.%f')) || '+00:00' AS date,
       headline, texts['links'] AS links, media, replies, retweets, likes, quotes,
       texts['locations'] AS locations, texts['persons'] AS persons,
       texts['organisations'] AS organisations, texts['events'] AS events,
       texts['groups'] AS groups, texts['places'] AS places, texts['objects'] AS objects
FROM headlines LEFT JOIN flat USING (id)
