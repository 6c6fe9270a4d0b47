-- Periods between priced rows, held while the 7-row mean lies above the 30-row mean.
WITH silver AS (SELECT * FROM daily_market),
gold AS ({{_gold_of_silver}}),
priced AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY date) AS n,
         coalesce(isfinite(ma_7) AND isfinite(ma_30) AND ma_7 - ma_30 > 1e-9 * ma_30, false) AS above
  FROM gold WHERE price_usd > 0 AND isfinite(price_usd))
SELECT a.coin_id, min(a.date) AS first_date, max(b.date) AS last_date, count(*) AS periods,
       count(*) FILTER (a.above) AS held_periods,
       count(*) FILTER (a.above AND NOT coalesce(p.above, false)) AS trades,
       coalesce(product(b.price_usd / a.price_usd) FILTER (a.above), 1.0) AS strategy_growth,
       arg_max(b.price_usd, b.date) / arg_min(a.price_usd, a.date) AS keep_growth
FROM priced a JOIN priced b ON b.coin_id = a.coin_id AND b.n = a.n + 1
LEFT JOIN priced p ON p.coin_id = a.coin_id AND p.n = a.n - 1
GROUP BY a.coin_id
