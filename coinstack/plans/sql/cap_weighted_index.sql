WITH dates AS (
  SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM daily_market)
),
priced AS (SELECT * FROM daily_market WHERE price_usd > 0 AND isfinite(price_usd)),
moved AS (
  SELECT n.date, count(*) AS members,
    sum(o.market_cap_usd * (n.price_usd / o.price_usd - 1) * 100) / sum(o.market_cap_usd) AS mean
  FROM dates JOIN priced n USING (date)
  JOIN priced o ON o.coin_id = n.coin_id AND o.date = dates.before
  WHERE o.market_cap_usd > 0 AND isfinite(o.market_cap_usd)
  GROUP BY n.date
),
returns AS (
  SELECT date, coalesce(members, 0) AS members,
    CASE WHEN before IS NOT NULL THEN coalesce(mean, 0) END AS return_pct
  FROM dates LEFT JOIN moved USING (date)
)
SELECT *, 100 * exp(sum(ln(1 + coalesce(return_pct, 0) / 100)) OVER (ORDER BY date)) AS level FROM returns
