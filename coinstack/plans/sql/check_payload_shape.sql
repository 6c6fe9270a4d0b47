-- Payloads whose body is not a JSON array.
SELECT batch_id, dt,
       CASE WHEN NOT json_valid(body) THEN 'not_json' ELSE 'not_array' END AS reason
FROM market_payloads
WHERE NOT json_valid(body) OR json_type(body) <> 'ARRAY'
