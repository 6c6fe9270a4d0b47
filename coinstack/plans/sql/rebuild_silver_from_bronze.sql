-- Silver rebuilt from all payloads alone.
SELECT coin_id, symbol, name, date, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct,
       'market-api' AS source, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS ingested_at
FROM ({{_bronze_winners}})
