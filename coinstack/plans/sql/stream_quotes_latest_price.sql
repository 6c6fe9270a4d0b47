-- Each coin's quote with the greatest (fetched_at, batch_id, pos).
SELECT id AS coin_id, fetched_at, current_price, last_updated
FROM market_quotes WHERE id IS NOT NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, batch_id DESC, pos DESC) = 1
