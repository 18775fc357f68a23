-- The legacy rows with their list texts read as lists.
WITH lists AS (
    UNPIVOT legacy_headlines
    ON links, locations, persons, organisations, events, groups, places, objects
    INTO NAME name VALUE text
), cut AS (
    SELECT *, regexp_extract_all(text, '(?s)"(?:[^"\\]|\\.)*"|[^\s\v{},"\\]+') AS elements
    FROM lists
), parsed AS (
    SELECT id, map(list(name), list([
               CASE WHEN e LIKE '"%' THEN regexp_replace(e[2:-2], '(?s)\\(.)', '\1', 'g')
                    WHEN lower(e) <> 'null' THEN e END
               FOR e IN elements])) AS lists
    FROM cut
    WHERE text = '{' || array_to_string(elements, ',') || '}'
    GROUP BY id
)
SELECT id, account, url, date, headline, lists['links'] AS links, media,
       replies, retweets, likes, quotes,
       lists['locations'] AS locations, lists['persons'] AS persons,
       lists['organisations'] AS organisations, lists['events'] AS events,
       lists['groups'] AS groups, lists['places'] AS places, lists['objects'] AS objects
FROM legacy_headlines LEFT JOIN parsed USING (id)
