SELECT window_start, kind, lemma, count(*) AS n_headlines,
       sum(coalesce(likes, 0))::BIGINT AS total_likes
FROM (SELECT *, time_bucket(INTERVAL 3 HOURS, date) - to_hours(unnest([0, 3])) AS window_start
      FROM ({{mentions}}))
GROUP BY ALL
HAVING count(*) >= 3
