-- Market totals per snapshot date.
SELECT date, count(*) AS coins,
       coalesce(sum(market_cap_usd), 0.0) AS total_market_cap_usd,
       coalesce(sum(volume_24h_usd), 0.0) AS total_volume_24h_usd,
       count(*) FILTER (WHERE price_usd = 0.0) AS zero_price,
       count(*) FILTER (WHERE price_usd IS NULL) AS null_price
FROM daily_market GROUP BY date
