-- Each coin's closing price, distinct quotes and first/last fetch per UTC day.
WITH q AS (
  SELECT * FROM market_quotes WHERE id IS NOT NULL AND id <> ''
  QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY fetched_at) = 1),
agg AS (
  SELECT id, CAST(fetched_at AS DATE) AS d, count(*) AS quotes,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM q GROUP BY id, CAST(fetched_at AS DATE)),
closes AS (
  SELECT id, CAST(fetched_at AS DATE) AS d, current_price
  FROM q QUALIFY row_number() OVER (PARTITION BY id, CAST(fetched_at AS DATE)
                                    ORDER BY fetched_at DESC, batch_id DESC, pos DESC) = 1)
SELECT a.id AS coin_id, a.d AS date, c.current_price AS close_price, a.quotes,
       a.first_fetched_at, a.last_fetched_at
FROM agg a JOIN closes c ON a.id = c.id AND a.d = c.d
