-- The five largest one-day gains and losses of each date.
WITH r AS (
  SELECT coin_id, date,
         CASE WHEN price_usd IS NULL OR prev IS NULL OR prev = 0 THEN NULL
              ELSE (price_usd - prev) / prev * 100 END AS return_1d_pct
  FROM (SELECT coin_id, date, price_usd,
               LAG(price_usd) OVER (PARTITION BY coin_id ORDER BY date) AS prev FROM daily_market)),
ranked AS (
  SELECT date, coin_id, return_1d_pct,
         row_number() OVER (PARTITION BY date ORDER BY return_1d_pct DESC, coin_id) AS g,
         row_number() OVER (PARTITION BY date ORDER BY return_1d_pct ASC, coin_id) AS l
  FROM r WHERE return_1d_pct IS NOT NULL)
SELECT date, 'gainer' AS direction, CAST(g AS INTEGER) AS rank, coin_id, return_1d_pct FROM ranked WHERE g <= 5
UNION ALL
SELECT date, 'loser' AS direction, CAST(l AS INTEGER) AS rank, coin_id, return_1d_pct FROM ranked WHERE l <= 5
