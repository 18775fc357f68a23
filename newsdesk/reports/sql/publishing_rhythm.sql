SELECT category, isodow(clock)::INT AS weekday_no, hour(clock)::INT AS hour_no,
       count(*) AS n_headlines, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM (SELECT category, timezone('Europe/Brussels', date) AS clock
      FROM headlines JOIN outlets USING (account))
GROUP BY category, weekday_no, hour_no
