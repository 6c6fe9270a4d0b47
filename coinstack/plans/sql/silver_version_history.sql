-- Runs of equal values among the cleaned records of each coin and day, in fetch order.
WITH rows AS (
  SELECT *, dt AS date, row(symbol, name, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct) AS state
  FROM ({{_payload_elements}}) WHERE kept AND bad_records = 0
), openings AS (
  SELECT * FROM rows
  WINDOW w AS (PARTITION BY coin_id, date ORDER BY fetched_at, batch_id, pos)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT coin_id, date, CAST(row_number() OVER w AS INTEGER) AS version, symbol, name,
       price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY coin_id, date ORDER BY fetched_at, batch_id, pos)
