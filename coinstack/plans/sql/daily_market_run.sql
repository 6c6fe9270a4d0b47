-- Gold after running the latest snapshot date whose payloads yield rows.
WITH recs AS (SELECT * FROM ({{_payload_elements}}) WHERE kept AND bad_records = 0),
day AS (SELECT max(dt) AS d FROM recs),
inc AS (
  SELECT coin_id, symbol, name, dt AS date, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct
  FROM recs WHERE dt = (SELECT d FROM day)
  QUALIFY row_number() OVER (PARTITION BY coin_id, dt ORDER BY fetched_at DESC, batch_id DESC, pos DESC) = 1),
silver AS (
  SELECT coalesce(s.coin_id, i.coin_id) AS coin_id, coalesce(s.date, i.date) AS date,
         CASE WHEN i.coin_id IS NOT NULL THEN i.price_usd ELSE s.price_usd END AS price_usd
  FROM daily_market s FULL OUTER JOIN inc i ON s.coin_id = i.coin_id AND s.date = i.date)
{{_gold_of_silver}}
