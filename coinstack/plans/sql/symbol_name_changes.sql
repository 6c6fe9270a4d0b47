-- Symbol or name changes between a coin's consecutive rows.
WITH p AS (
  SELECT coin_id, date, symbol, name,
         row_number() OVER (PARTITION BY coin_id ORDER BY date) AS rn,
         LAG(symbol) OVER (PARTITION BY coin_id ORDER BY date) AS prev_symbol,
         LAG(name) OVER (PARTITION BY coin_id ORDER BY date) AS prev_name
  FROM daily_market)
SELECT coin_id, date, 'symbol' AS field, prev_symbol AS old_value, symbol AS new_value
FROM p WHERE rn > 1 AND symbol IS DISTINCT FROM prev_symbol
UNION ALL
SELECT coin_id, date, 'name' AS field, prev_name AS old_value, name AS new_value
FROM p WHERE rn > 1 AND name IS DISTINCT FROM prev_name
