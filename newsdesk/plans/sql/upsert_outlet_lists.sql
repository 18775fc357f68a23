WITH incoming AS ({{bootstrap_tables}})
SELECT account, i.outlet, i.outlet_id, i.category, i.importance, i.country,
       CASE WHEN o.outlet IS NULL THEN 'inserted'
            WHEN (i.outlet, i.outlet_id, i.category, i.importance, i.country) IS DISTINCT FROM
                 (o.outlet, o.outlet_id, o.category, o.importance, o.country) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM incoming i LEFT JOIN outlets o USING (account)
UNION ALL
SELECT account, outlet, outlet_id, category, importance, country, 'unchanged'
FROM outlets ANTI JOIN incoming USING (account)
