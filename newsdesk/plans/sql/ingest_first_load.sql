WITH admitted AS (
    FROM ({{parse_landed_posts}})
    WHERE date >= TIMESTAMPTZ '1900-01-01 00:00:00+00'
      AND account IN (SELECT account FROM outlets WHERE importance <> 'international')
)
FROM ({{first_sightings}})
