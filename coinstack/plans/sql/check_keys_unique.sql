-- Keys submitted more than once.
SELECT coin_id, date, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       count(*) > count(DISTINCT batch_id) AS same_batch
FROM market_updates WHERE coin_id IS NOT NULL AND date IS NOT NULL
GROUP BY coin_id, date HAVING count(*) > 1
