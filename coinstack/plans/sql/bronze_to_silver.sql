-- Stored silver after upserting the latest cleaned record per key from all payloads.
WITH inc AS ({{_bronze_winners}})
SELECT coalesce(s.coin_id, i.coin_id) AS coin_id,
       CASE WHEN i.coin_id IS NOT NULL THEN i.symbol ELSE s.symbol END AS symbol,
       CASE WHEN i.coin_id IS NOT NULL THEN i.name ELSE s.name END AS name,
       coalesce(s.date, i.date) AS date,
       CASE WHEN i.coin_id IS NOT NULL THEN i.price_usd ELSE s.price_usd END AS price_usd,
       CASE WHEN i.coin_id IS NOT NULL THEN i.market_cap_usd ELSE s.market_cap_usd END AS market_cap_usd,
       CASE WHEN i.coin_id IS NOT NULL THEN i.volume_24h_usd ELSE s.volume_24h_usd END AS volume_24h_usd,
       CASE WHEN i.coin_id IS NOT NULL THEN i.price_change_24h_pct ELSE s.price_change_24h_pct END AS price_change_24h_pct,
       CASE WHEN s.coin_id IS NOT NULL THEN s.source ELSE 'market-api' END AS source,
       CASE WHEN i.coin_id IS NOT NULL THEN TIMESTAMPTZ '2025-02-01 00:00:00+00' ELSE s.ingested_at END AS ingested_at
FROM daily_market s FULL OUTER JOIN inc i ON s.coin_id = i.coin_id AND s.date = i.date
