-- The four measures of each valid-id element coerced to doubles, and whether all converted.
SELECT batch_id, pos, price_usd, market_cap_usd, volume_24h_usd, price_change_24h_pct, convertible
FROM ({{_payload_elements}}) WHERE kept
