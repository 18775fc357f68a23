WITH admitted AS (
    FROM ({{parse_landed_posts}}) JOIN ({{plan_accounts}}) USING (account)
    WHERE polled AND date >= since AND id NOT IN (SELECT id FROM headlines)
)
FROM ({{first_sightings}})
