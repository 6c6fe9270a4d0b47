-- The latest submitted row per key.
SELECT * FROM market_updates WHERE coin_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY loaded_at DESC, batch_id DESC, pos DESC) = 1
