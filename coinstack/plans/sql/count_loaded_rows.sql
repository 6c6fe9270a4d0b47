-- Cleaned rows submitted per snapshot date.
SELECT dt AS date, count(*) AS rows_submitted, count(DISTINCT batch_id) AS batches, count(DISTINCT coin_id) AS coins
FROM ({{_payload_elements}}) WHERE kept AND bad_records = 0 GROUP BY dt
