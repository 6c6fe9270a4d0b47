-- Key and price of every silver row (open date range).
SELECT coin_id, date, price_usd FROM daily_market
