-- Every calendar day from a coin's first to its last known price, with the latest price by then.
WITH known AS (SELECT coin_id, date, price_usd FROM daily_market WHERE price_usd > 0 AND isfinite(price_usd)),
days AS (
  SELECT coin_id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM known GROUP BY coin_id),
panel AS (
  SELECT d.coin_id, d.date, k.price_usd, CAST(d.date - k.date AS INTEGER) AS age_days
  FROM days d ASOF JOIN known k ON d.coin_id = k.coin_id AND d.date >= k.date)
SELECT p.coin_id, p.date, p.price_usd, p.age_days,
       (p.price_usd - a.price_usd) / a.price_usd * 100 AS return_1d_pct,
       (p.price_usd - b.price_usd) / b.price_usd * 100 AS return_7d_pct,
       (p.price_usd - c.price_usd) / c.price_usd * 100 AS return_30d_pct
FROM panel p
LEFT JOIN panel a ON a.coin_id = p.coin_id AND a.date = p.date - 1
LEFT JOIN panel b ON b.coin_id = p.coin_id AND b.date = p.date - 7
LEFT JOIN panel c ON c.coin_id = p.coin_id AND c.date = p.date - 30
