-- Cleaned rows of every accepted payload, dated by the payload's dt.
SELECT batch_id, pos, coin_id, symbol, name, dt AS date,
       price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct
FROM ({{_payload_elements}}) WHERE kept AND bad_records = 0
