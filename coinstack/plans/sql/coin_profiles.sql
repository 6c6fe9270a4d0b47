-- The latest known value of each field, over quotes in fetch order.
WITH quotes AS (
  SELECT *, row_number() OVER (ORDER BY fetched_at NULLS FIRST, batch_id NULLS FIRST, pos NULLS FIRST) AS n
  FROM market_quotes WHERE id <> ''),
quoted AS (
  SELECT id, arg_max(symbol, n) FILTER (symbol IS NOT NULL) AS symbol, arg_max(name, n) FILTER (name IS NOT NULL) AS name,
         arg_max(image, n) FILTER (image IS NOT NULL) AS image,
         arg_max(circulating_supply, n) FILTER (circulating_supply IS NOT NULL) AS circulating_supply,
         arg_max(max_supply, n) FILTER (max_supply IS NOT NULL) AS max_supply,
         arg_max(ath, n) FILTER (ath IS NOT NULL AND ath_date IS NOT NULL) AS ath,
         arg_max(ath_date, n) FILTER (ath IS NOT NULL AND ath_date IS NOT NULL) AS ath_date,
         min(fetched_at) AS first_quoted_at, max(fetched_at) AS last_quoted_at
  FROM quotes GROUP BY id)
SELECT coalesce(q.id, u.coin_id) AS coin_id, coalesce(q.symbol, u.symbol) AS symbol, coalesce(q.name, u.name) AS name,
       image, circulating_supply, max_supply, ath, ath_date, first_quoted_at, last_quoted_at, coalesce(u.tracked, false) AS tracked
FROM quoted q FULL OUTER JOIN (SELECT * FROM coin_universe WHERE coin_id <> '') u ON u.coin_id = q.id
