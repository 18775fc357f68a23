SELECT line_id, account, reason, payload
FROM ({{judged_lines}})
WHERE reason IS NOT NULL
