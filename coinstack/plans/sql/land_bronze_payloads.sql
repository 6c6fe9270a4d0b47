-- Every payload row, body unchanged.
SELECT dt, batch_id, fetched_at, body FROM market_payloads
