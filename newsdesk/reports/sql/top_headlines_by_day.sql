SELECT day, country,
       row_number() OVER (PARTITION BY day, country ORDER BY engagement DESC, id)::INT AS rank_no,
       id, account, headline, engagement
FROM (SELECT *, date::DATE AS day,
             list_sum([0, replies, retweets, likes, quotes])::BIGINT AS engagement
      FROM headlines JOIN outlets USING (account))
QUALIFY rank_no <= 3
