-- Percent change from the coin's previous row; NULL without a usable previous price.
SELECT coin_id, date,
       CASE WHEN price_usd IS NULL OR prev IS NULL OR prev = 0 THEN NULL
            ELSE (price_usd - prev) / prev * 100 END AS return_1d_pct
FROM (SELECT coin_id, date, price_usd,
             LAG(price_usd) OVER (PARTITION BY coin_id ORDER BY date) AS prev
      FROM daily_market)
