FROM ({{restored_legacy_rows}})
WHERE id NOT IN (SELECT id FROM headlines)
