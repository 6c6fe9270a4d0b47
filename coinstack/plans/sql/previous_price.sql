-- Price of each coin's previous row by date.
SELECT coin_id, date, price_usd,
       LAG(price_usd) OVER (PARTITION BY coin_id ORDER BY date) AS prev_price
FROM daily_market
