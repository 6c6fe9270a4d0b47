-- The ten largest non-NULL market caps of each date, ties by coin id.
SELECT date, rank, coin_id, market_cap_usd
FROM (SELECT date, coin_id, market_cap_usd,
             CAST(row_number() OVER (PARTITION BY date ORDER BY market_cap_usd DESC, coin_id ASC) AS INTEGER) AS rank
      FROM daily_market WHERE market_cap_usd IS NOT NULL)
WHERE rank <= 10
