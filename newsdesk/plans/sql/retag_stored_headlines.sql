WITH texts AS (
    SELECT id, headline,
           [locations, persons, organisations, events, groups, places, objects] AS old_lists
    FROM headlines
)
SELECT * EXCLUDE (headline, old_lists),
       [locations, persons, organisations, events, groups, places, objects]
           IS DISTINCT FROM old_lists AS changed
FROM ({{tagged_texts}})
