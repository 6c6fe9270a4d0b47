-- Quotes updated more than an hour before they were fetched.
SELECT DISTINCT batch_id, pos, id, fetched_at, last_updated,
       CAST(floor((epoch_us(fetched_at) - epoch_us(last_updated)) / 1000000) AS BIGINT) AS lag_seconds
FROM market_quotes
WHERE last_updated IS NOT NULL AND epoch_us(fetched_at) - epoch_us(last_updated) > CAST(3600 AS BIGINT) * 1000000
