-- The seven fields silver uses; measures only when they are JSON numbers.
SELECT batch_id, pos, coin_id, symbol, name,
       CASE WHEN json_type(v_price) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(v_price::VARCHAR AS DOUBLE) END AS price_usd,
       CASE WHEN json_type(v_cap) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(v_cap::VARCHAR AS DOUBLE) END AS market_cap_usd,
       CASE WHEN json_type(v_volume) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(v_volume::VARCHAR AS DOUBLE) END AS volume_24h_usd,
       CASE WHEN json_type(v_change) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(v_change::VARCHAR AS DOUBLE) END AS price_change_24h_pct
FROM ({{_payload_elements}}) WHERE kept
