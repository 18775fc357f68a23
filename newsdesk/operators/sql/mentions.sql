-- One row per headline and entity in it.
SELECT DISTINCT id, account, date, likes, kind, lemma
FROM ({{positioned_mentions}})
