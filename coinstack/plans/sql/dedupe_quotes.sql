-- One row per distinct quote row.
SELECT DISTINCT * FROM market_quotes
