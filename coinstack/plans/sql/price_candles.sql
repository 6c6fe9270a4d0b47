WITH priced AS (
  SELECT DISTINCT id, fetched_at, batch_id, pos, current_price, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM market_quotes
  WHERE id <> '' AND current_price > 0 AND isfinite(current_price)
),
periods AS (
  SELECT *, 'day' AS grain, day AS period_start FROM priced
  UNION ALL SELECT *, 'week', CAST(date_trunc('week', day) AS DATE) FROM priced
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM priced
)
SELECT
  id AS coin_id, grain, period_start,
  first(current_price ORDER BY fetched_at, batch_id, pos) AS open,
  max(current_price) AS high,
  min(current_price) AS low,
  last(current_price ORDER BY fetched_at, batch_id, pos) AS close,
  count(*) AS quotes
FROM periods
GROUP BY ALL
