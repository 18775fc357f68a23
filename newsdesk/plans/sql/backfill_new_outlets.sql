WITH newcomers AS (
    SELECT account, since FROM ({{plan_accounts}}) WHERE origin = 'listed'
), admitted AS (
    FROM ({{parse_landed_posts}}) JOIN newcomers USING (account)
    WHERE date >= since AND id NOT IN (SELECT id FROM headlines)
)
SELECT account, count(id) AS n_added,
       coalesce(sum(len(locations || persons || organisations || events || groups || places
                        || objects)), 0)::BIGINT AS n_entities,
       min(date) AS first_date, max(date) AS last_date
FROM newcomers LEFT JOIN ({{first_sightings}}) USING (account)
GROUP BY account
