WITH silver AS (
  SELECT coin_id, date, price_usd FROM recent_market
  UNION ALL
  SELECT coin_id, date, price_usd FROM daily_market ANTI JOIN recent_market USING (coin_id, date)
),
changes AS (
  SELECT coin_id, max(date) AS last_change_date
  FROM (
    SELECT *, lag(price_usd) OVER (PARTITION BY coin_id ORDER BY date) AS before FROM silver WHERE price_usd <> 0
  )
  WHERE price_usd IS DISTINCT FROM before
  GROUP BY coin_id
)
SELECT
  coin_id, last_date, (SELECT max(date) FROM silver) - last_date AS days_since_row,
  last_change_date, (SELECT max(date) FROM silver) - last_change_date AS days_since_change
FROM (SELECT coin_id, max(date) AS last_date FROM silver GROUP BY coin_id) LEFT JOIN changes USING (coin_id)
