-- Missing calendar days in each coin's history.
WITH g AS (
  SELECT coin_id, date, date - LAG(date) OVER (PARTITION BY coin_id ORDER BY date) - 1 AS gap
  FROM daily_market)
SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS rows,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY coin_id
