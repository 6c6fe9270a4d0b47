-- Fetches per snapshot date and mode: distinct batches and the latest request.
SELECT dt, mode, count(DISTINCT batch_id) AS batches, max(requested_at_utc) AS last_request
FROM fetch_meta GROUP BY dt, mode
