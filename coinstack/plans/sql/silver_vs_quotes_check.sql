WITH compared AS (
  SELECT coin_id, date, price_usd, low, high, quotes,
    CASE WHEN price_usd < low THEN (price_usd - low) / low * 100
         WHEN price_usd > high THEN (price_usd - high) / high * 100 ELSE 0 END AS deviation_pct
  FROM daily_market
  JOIN (SELECT coin_id, period_start AS date, low, high, quotes FROM ({{price_candles}}) WHERE grain = 'day') USING (coin_id, date)
  WHERE NOT isnan(price_usd)
)
SELECT * FROM compared WHERE abs(deviation_pct) > 5
