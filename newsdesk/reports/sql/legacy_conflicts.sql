WITH older AS (
    FROM (SELECT id, to_json(COLUMNS(* EXCLUDE id))::VARCHAR FROM ({{restored_legacy_rows}}))
    UNPIVOT INCLUDE NULLS (old FOR column_name IN (COLUMNS(* EXCLUDE id)))
), stored AS (
    FROM (SELECT id, to_json(COLUMNS(* EXCLUDE id))::VARCHAR FROM headlines)
    UNPIVOT INCLUDE NULLS (new FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
SELECT column_name, count(*) AS n_shared,
       count(*) FILTER (old IS DISTINCT FROM new) AS n_differing,
       count(old) FILTER (new IS NULL) AS n_only_legacy
FROM older JOIN stored USING (id, column_name)
GROUP BY column_name
