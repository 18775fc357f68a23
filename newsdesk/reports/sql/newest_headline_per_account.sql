SELECT account, id, date, url, headline
FROM headlines
QUALIFY row_number() OVER (PARTITION BY account ORDER BY date DESC, id DESC) = 1
ORDER BY account
