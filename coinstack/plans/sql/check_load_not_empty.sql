-- Snapshot dates with payloads but no cleaned row.
WITH clean AS (SELECT DISTINCT dt FROM ({{_payload_elements}}) WHERE kept AND bad_records = 0),
rejected AS (
  SELECT batch_id FROM market_payloads WHERE NOT json_valid(body) OR json_type(body) <> 'ARRAY'
  UNION
  SELECT batch_id FROM ({{_payload_elements}}) WHERE bad_records > 0)
SELECT dt, count(*) AS payloads, count(*) FILTER (WHERE batch_id IN (SELECT batch_id FROM rejected)) AS rejected
FROM market_payloads WHERE dt NOT IN (SELECT dt FROM clean)
GROUP BY dt
