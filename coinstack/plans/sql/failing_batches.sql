-- Payloads the cleaning rejects whole.
SELECT batch_id, dt, 'not_array' AS reason, CAST(0 AS BIGINT) AS bad_records
FROM market_payloads WHERE NOT json_valid(body) OR json_type(body) <> 'ARRAY'
UNION ALL
SELECT batch_id, dt, 'bad_measure' AS reason, CAST(max(bad_records) AS BIGINT) AS bad_records
FROM ({{_payload_elements}}) WHERE bad_records > 0 GROUP BY batch_id, dt
