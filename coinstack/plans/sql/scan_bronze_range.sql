-- Payload rows of the whole (open) date range.
SELECT dt, batch_id, fetched_at, body FROM market_payloads
