-- Per snapshot date: payloads, metadata and their orphans.
WITH p AS (
  SELECT dt, count(*) AS payloads,
         count(DISTINCT batch_id) FILTER (WHERE batch_id NOT IN (SELECT batch_id FROM fetch_meta)) AS no_meta
  FROM market_payloads GROUP BY dt),
m AS (
  SELECT dt, count(DISTINCT batch_id) AS meta_batches,
         count(*) - count(DISTINCT batch_id) AS repeated_meta,
         count(DISTINCT batch_id) FILTER (WHERE mode = 'api') AS api,
         count(DISTINCT batch_id) FILTER (WHERE mode = 'mock') AS mock,
         count(DISTINCT batch_id) FILTER (WHERE batch_id NOT IN (SELECT batch_id FROM market_payloads)) AS no_payload
  FROM fetch_meta GROUP BY dt)
SELECT coalesce(p.dt, m.dt) AS dt,
       coalesce(payloads, 0) AS payloads, coalesce(meta_batches, 0) AS meta_batches,
       coalesce(repeated_meta, 0) AS repeated_meta, coalesce(api, 0) AS api, coalesce(mock, 0) AS mock,
       coalesce(no_meta, 0) AS no_meta, coalesce(no_payload, 0) AS no_payload
FROM p FULL OUTER JOIN m ON p.dt = m.dt
