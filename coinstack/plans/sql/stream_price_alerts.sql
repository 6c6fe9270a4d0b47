-- Jumps of 5 percent or more between quotes of a coin at most an hour apart.
WITH priced AS (
  SELECT DISTINCT batch_id, pos, id, fetched_at, current_price
  FROM market_quotes WHERE id <> '' AND current_price > 0 AND isfinite(current_price)
), pairs AS (
  SELECT *, lag(current_price) OVER w AS previous_price, lag(fetched_at) OVER w AS previous_at
  FROM priced WINDOW w AS (PARTITION BY id ORDER BY fetched_at, batch_id, pos)
)
SELECT batch_id, pos, id AS coin_id, fetched_at, previous_price, current_price,
       (current_price - previous_price) / previous_price * 100 AS change_pct
FROM pairs
WHERE fetched_at - previous_at <= INTERVAL 3600 SECONDS AND abs(current_price - previous_price) * 100 >= 5 * previous_price
