SELECT id, kind, pos, lemma, account, date, country
FROM ({{positioned_mentions}}) LEFT JOIN outlets USING (account)
