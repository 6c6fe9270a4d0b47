-- Least-squares trend of log price on day number per coin.
WITH pts AS (
  SELECT coin_id, CAST(date - DATE '1970-01-01' AS DOUBLE) AS x, ln(price_usd) AS y
  FROM daily_market WHERE price_usd > 0 AND NOT isnan(price_usd))
SELECT coin_id, count(*) AS points, regr_slope(y, x) AS slope_per_day,
       (exp(regr_slope(y, x)) - 1) * 100 AS growth_pct_per_day,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM pts GROUP BY coin_id
HAVING count(*) >= 2 AND var_pop(x) > 0
