SELECT account, count(*) AS n_posts, quantile_cont(lag, 0.5) AS median_lag,
       quantile_cont(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM (SELECT account, id, min(epoch_us(fetched_at) - epoch_us(date)) / 1e6 AS lag
      FROM fetched_posts
      WHERE id IS NOT NULL AND date IS NOT NULL
      GROUP BY ALL)
GROUP BY account
