-- Days on which the 7-row mean crosses the 30-row mean.
WITH w AS (
  SELECT coin_id, date,
         list(price_usd) OVER (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS w7,
         list(price_usd) OVER (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS w30
  FROM daily_market),
g AS (
  SELECT coin_id, date,
         list_reduce(list_filter(w7, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE)
           / NULLIF(len(list_filter(w7, lambda x: x IS NOT NULL)), 0) AS ma_7,
         list_reduce(list_filter(w30, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE)
           / NULLIF(len(list_filter(w30, lambda x: x IS NOT NULL)), 0) AS ma_30
  FROM w),
d AS (
  SELECT *, CASE WHEN abs(ma_7 - ma_30) <= 1e-9 * abs(ma_30) THEN 0.0 ELSE ma_7 - ma_30 END AS d FROM g),
p AS (SELECT *, LAG(d) OVER (PARTITION BY coin_id ORDER BY date) AS prev_d FROM d)
SELECT coin_id, date,
       CASE WHEN prev_d <= 0 AND d > 0 THEN 'up' ELSE 'down' END AS direction, ma_7, ma_30
FROM p
WHERE d IS NOT NULL AND prev_d IS NOT NULL
  AND ((prev_d <= 0 AND d > 0) OR (prev_d >= 0 AND d < 0))
