SELECT category,
       CASE WHEN json_type(items) = 'NULL' OR json(items)::VARCHAR = '[]' THEN 'none'
            WHEN json_type(items, '$[0].type') = 'VARCHAR' THEN items ->> '$[0].type'
            ELSE 'other' END AS media_type,
       count(*) AS n_headlines, sum(json_array_length(items))::BIGINT AS n_items,
       avg(likes) AS mean_likes, median(likes::DOUBLE) AS median_likes
FROM (SELECT *, CASE WHEN media IS NULL THEN 'null' WHEN json_valid(media) THEN media
                     ELSE '{}' END AS items
      FROM headlines JOIN outlets USING (account))
GROUP BY ALL
