-- Silver rows of tracked coins.
SELECT * FROM daily_market
WHERE coin_id IN (SELECT coin_id FROM coin_universe WHERE tracked)
