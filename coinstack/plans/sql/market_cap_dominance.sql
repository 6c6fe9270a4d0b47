-- Each coin's share of its date's total market cap, in percent.
SELECT coin_id, date, market_cap_usd,
       CASE WHEN t = 0 THEN NULL ELSE market_cap_usd / t * 100 END AS share_pct
FROM (SELECT *, sum(market_cap_usd) OVER (PARTITION BY date) AS t FROM daily_market)
