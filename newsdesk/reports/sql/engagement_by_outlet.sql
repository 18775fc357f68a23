SELECT *, rank() OVER (PARTITION BY month, country
                       ORDER BY replies + retweets + likes + quotes DESC)::INT AS rank_no
FROM (SELECT date_trunc('month', date)::DATE AS month, account, outlet, country,
             count(*) AS n_headlines,
             sum(coalesce(replies, 0))::BIGINT AS replies,
             sum(coalesce(retweets, 0))::BIGINT AS retweets,
             sum(coalesce(likes, 0))::BIGINT AS likes,
             sum(coalesce(quotes, 0))::BIGINT AS quotes,
             avg(likes) AS mean_likes
      FROM headlines JOIN outlets USING (account)
      GROUP BY ALL)
