SELECT account, since, 'stored' AS origin, true AS polled
FROM ({{latest_per_account}})
UNION ALL
SELECT account, TIMESTAMPTZ '1900-01-01 00:00:00+00', 'listed', NOT EXISTS (FROM headlines)
FROM outlets
WHERE importance <> 'international' AND account NOT IN (SELECT account FROM headlines)
