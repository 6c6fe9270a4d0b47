-- Tracked coins present and missing on every calendar date of silver's span.
WITH ids AS (SELECT DISTINCT coin_id FROM coin_universe WHERE tracked),
days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily_market),
present AS (
  SELECT date, count(DISTINCT coin_id) AS present FROM daily_market
  WHERE coin_id IN (SELECT coin_id FROM ids) GROUP BY date)
SELECT d.date, (SELECT count(*) FROM ids) AS tracked, coalesce(p.present, 0) AS present,
       (SELECT count(*) FROM ids) - coalesce(p.present, 0) AS missing
FROM days d LEFT JOIN present p USING (date)
