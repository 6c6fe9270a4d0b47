-- Each coin's most recent row.
SELECT * FROM daily_market
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY date DESC) = 1
