SELECT id, date, account, outlet, country, headline
FROM headlines LEFT JOIN outlets USING (account)
WHERE timezone('Europe/Brussels', date)::DATE = DATE '2024-04-08'
