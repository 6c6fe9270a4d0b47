-- Loader batches holding a row with a NULL key.
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE coin_id IS NULL) AS null_coin_id,
       count(*) FILTER (WHERE date IS NULL) AS null_date
FROM market_updates GROUP BY batch_id
HAVING count(*) FILTER (WHERE coin_id IS NULL OR date IS NULL) > 0
