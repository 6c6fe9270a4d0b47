-- For each coin and day, silver as known at the day's end, and that day's metrics over it.
-- Means add prices in the order of dates, so that their last digits are fixed.
WITH stored AS (
  SELECT coin_id, date, price_usd FROM recent_market
  UNION ALL
  SELECT coin_id, date, price_usd FROM daily_market d ANTI JOIN recent_market r ON r.coin_id = d.coin_id AND r.date = d.date),
states AS (
  SELECT coin_id, date, price_usd, date AS known_on, NULL::TIMESTAMPTZ AS loaded_at, NULL::BIGINT AS batch_id, NULL::INTEGER AS pos FROM stored
  UNION ALL
  SELECT coin_id, date, price_usd, CAST(loaded_at AS DATE), loaded_at, batch_id, pos FROM market_updates
  WHERE batch_id NOT IN (SELECT batch_id FROM market_updates WHERE coin_id IS NULL OR date IS NULL)),
days AS (SELECT DISTINCT coin_id, date AS today FROM states),
known AS (
  SELECT s.coin_id, today, s.date, s.price_usd
  FROM days d JOIN states s ON s.coin_id = d.coin_id AND s.date <= today AND s.known_on <= today
  QUALIFY row_number() OVER (
    PARTITION BY s.coin_id, today, s.date ORDER BY loaded_at DESC NULLS LAST, batch_id DESC NULLS LAST, pos DESC NULLS LAST) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id, today ORDER BY date DESC) AS back FROM known)
SELECT coin_id, today AS date, max(price_usd) FILTER (back = 1) AS price_usd,
       (max(price_usd) FILTER (back = 1) - max(price_usd) FILTER (back = 2)) / nullif(max(price_usd) FILTER (back = 2), 0) * 100 AS return_1d_pct,
       list_reduce(list(price_usd ORDER BY date) FILTER (back <= 7 AND price_usd IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE)
         / nullif(count(price_usd) FILTER (back <= 7), 0) AS ma_7,
       list_reduce(list(price_usd ORDER BY date) FILTER (back <= 30 AND price_usd IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE)
         / nullif(count(price_usd) FILTER (back <= 30), 0) AS ma_30
FROM ranked GROUP BY coin_id, today HAVING max(date) = today
