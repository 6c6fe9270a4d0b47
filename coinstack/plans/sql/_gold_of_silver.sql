-- Fragment: gold metrics over a CTE named silver, stamped with the replay run time.
SELECT coin_id, date, price_usd,
       CASE WHEN price_usd IS NULL OR prev IS NULL OR prev = 0 THEN NULL
            ELSE (price_usd - prev) / prev * 100 END AS return_1d_pct,
       list_reduce(list_filter(w7, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE)
         / NULLIF(len(list_filter(w7, lambda x: x IS NOT NULL)), 0) AS ma_7,
       list_reduce(list_filter(w30, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE)
         / NULLIF(len(list_filter(w30, lambda x: x IS NOT NULL)), 0) AS ma_30,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS updated_at
FROM (SELECT coin_id, date, price_usd,
             LAG(price_usd) OVER (PARTITION BY coin_id ORDER BY date) AS prev,
             list(price_usd) OVER (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS w7,
             list(price_usd) OVER (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS w30
      FROM silver)
