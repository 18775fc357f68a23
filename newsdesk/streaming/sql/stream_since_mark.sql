WITH posts AS (FROM fetched_posts WHERE id IS NOT NULL AND date IS NOT NULL)
FROM (SELECT DISTINCT fetch_id, feed_pos, cycle_no, account, id, date,
             greatest(coalesce(m.since, TIMESTAMPTZ '1900-01-01 00:00:00+00'),
                      (SELECT max(date) FROM posts e
                       WHERE e.account = p.account AND e.cycle_no < p.cycle_no)) AS since
      FROM posts p LEFT JOIN ({{latest_per_account}}) m USING (account))
WHERE date >= since
