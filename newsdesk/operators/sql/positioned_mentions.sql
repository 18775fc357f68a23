-- One row per non-null element of the seven entity lists.
WITH lists AS (
    UNPIVOT headlines ON locations, persons, organisations, events, groups, places, objects
    INTO NAME kind VALUE lemmas
)
FROM (SELECT id, account, date, likes, kind,
             unnest(range(len(lemmas)))::INT AS pos, unnest(lemmas) AS lemma
      FROM lists)
WHERE lemma IS NOT NULL
