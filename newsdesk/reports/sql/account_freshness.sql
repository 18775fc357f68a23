WITH gaps AS (
    SELECT account, date,
           epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY account ORDER BY date) AS gap
    FROM headlines
), timed AS (
    SELECT account, max(date) AS last_date,
           ((SELECT epoch_us(max(date)) FROM headlines) - epoch_us(max(date))) // 1000000
               AS silent_seconds,
           max(gap) // 1000000 AS longest_gap_seconds
    FROM outlets LEFT JOIN gaps USING (account)
    GROUP BY account
)
SELECT *, CASE WHEN last_date IS NULL THEN 'never'
               WHEN silent_seconds > 86400 AND silent_seconds > coalesce(longest_gap_seconds, 0)
               THEN 'stalled' ELSE 'active' END AS status
FROM timed
