-- The gazetteer's names in each distinct headline of `texts`.
WITH entries AS (
    SELECT regexp_extract_all(surface, '[\p{L}\p{N}]+|[^\s\v\p{Z}]') AS name, label, lemma
    FROM gazetteer
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY surface) = 1
), tokenized AS (
    SELECT DISTINCT headline, regexp_extract_all(headline, '[\p{L}\p{N}]+|[^\s\v\p{Z}]') AS tokens
    FROM texts
), starts AS (
    SELECT headline, tokens, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos
    FROM tokenized
), matches AS (
    SELECT headline, pos::INT AS pos, len(name)::INT AS n_tokens, label, lemma
    FROM starts JOIN entries ON token = name[1] AND tokens[pos + 1 : pos + len(name)] = name
)
SELECT *
FROM matches m
WHERE NOT EXISTS (
    FROM matches o
    WHERE o.headline = m.headline AND o.pos < m.pos + m.n_tokens AND m.pos < o.pos + o.n_tokens
      AND (o.n_tokens > m.n_tokens OR o.n_tokens = m.n_tokens AND o.pos < m.pos))
