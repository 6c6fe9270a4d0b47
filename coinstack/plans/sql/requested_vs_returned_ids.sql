-- Ids a fetch asked for but did not get, or got without asking.
WITH with_meta AS (
  SELECT DISTINCT batch_id FROM market_payloads WHERE batch_id IN (SELECT batch_id FROM fetch_meta)),
asked AS (
  SELECT DISTINCT batch_id, coin_id FROM (
    SELECT batch_id, unnest(
             CASE WHEN mode = 'api' THEN list_transform(
                    string_split(coalesce(regexp_extract(url, '[?&]ids=([^&#]*)', 1), ''), '%2C'), lambda t: url_decode(t))
                  WHEN mode = 'mock' THEN coins END) AS coin_id
    FROM fetch_meta WHERE batch_id IN (SELECT batch_id FROM with_meta))
  WHERE coin_id IS NOT NULL AND coin_id <> ''),
returned AS (
  SELECT DISTINCT batch_id, coin_id FROM ({{_payload_elements}})
  WHERE kept AND bad_records = 0 AND batch_id IN (SELECT batch_id FROM with_meta))
SELECT coalesce(a.batch_id, r.batch_id) AS batch_id, coalesce(a.coin_id, r.coin_id) AS coin_id,
       CASE WHEN r.coin_id IS NULL THEN 'missing' ELSE 'extra' END AS side
FROM asked a FULL OUTER JOIN returned r ON a.batch_id = r.batch_id AND a.coin_id = r.coin_id
WHERE a.coin_id IS NULL OR r.coin_id IS NULL
