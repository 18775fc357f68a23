SELECT fetched_posts.*
FROM fetched_posts JOIN ({{latest_per_account}}) USING (account)
WHERE date >= since
