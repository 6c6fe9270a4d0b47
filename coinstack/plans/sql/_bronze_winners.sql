-- Fragment: the latest cleaned record per (coin_id, date) over all accepted payloads.
SELECT coin_id, symbol, name, dt AS date, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct
FROM ({{_payload_elements}})
WHERE kept AND bad_records = 0
QUALIFY row_number() OVER (PARTITION BY coin_id, dt ORDER BY fetched_at DESC, batch_id DESC, pos DESC) = 1
