-- Mean of the non-NULL prices among this row and up to 29 rows before it, summed in row order.
SELECT coin_id, date,
       list_reduce(list_filter(w, lambda x: x IS NOT NULL), lambda a, b: a + b, 0.0::DOUBLE)
         / NULLIF(len(list_filter(w, lambda x: x IS NOT NULL)), 0) AS ma_30
FROM (SELECT coin_id, date,
             list(price_usd) OVER (PARTITION BY coin_id ORDER BY date
                                   ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS w
      FROM daily_market)
