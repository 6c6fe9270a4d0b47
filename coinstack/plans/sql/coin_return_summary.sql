-- Per-coin summary of one-day returns.
WITH r AS (
  SELECT coin_id, date,
         CASE WHEN price_usd IS NULL OR prev IS NULL OR prev = 0 THEN NULL
              ELSE (price_usd - prev) / prev * 100 END AS ret
  FROM (SELECT coin_id, date, price_usd,
               LAG(price_usd) OVER (PARTITION BY coin_id ORDER BY date) AS prev FROM daily_market))
SELECT coin_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count(ret) AS returns, avg(ret) AS mean_return, min(ret) AS min_return, max(ret) AS max_return
FROM r GROUP BY coin_id
