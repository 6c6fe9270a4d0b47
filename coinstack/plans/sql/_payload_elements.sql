-- Fragment: one row per element of every JSON-array body, with its kind, the
-- cleaned fields, and its payload's verdict (the loader's cleaning rules).
WITH shaped AS (
  SELECT dt, batch_id, fetched_at, body,
         CASE WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS shape_reason
  FROM market_payloads),
lists AS (
  SELECT dt, batch_id, fetched_at, json_extract(body, '$[*]') AS l
  FROM shaped WHERE shape_reason IS NULL),
elems AS (
  SELECT dt, batch_id, fetched_at, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos, unnest(l) AS e
  FROM lists),
fields AS (
  SELECT *,
         CASE json_type(e) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
         json_extract(e, '$.id') AS v_id, json_extract(e, '$.symbol') AS v_symbol, json_extract(e, '$.name') AS v_name,
         json_extract(e, '$.current_price') AS v_price, json_extract(e, '$.market_cap') AS v_cap,
         json_extract(e, '$.total_volume') AS v_volume, json_extract(e, '$.price_change_percentage_24h') AS v_change
  FROM elems),
typed AS (
  SELECT *,
         [v_id, v_price, v_cap, v_volume, v_change] AS vs
  FROM fields),
falsy AS (
  SELECT *,
         list_transform(vs, lambda v:
           v IS NULL OR json_type(v) = 'NULL'
           OR (json_type(v) = 'BOOLEAN' AND v::VARCHAR = 'false')
           OR (json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(v::VARCHAR AS DOUBLE) = 0)
           OR (json_type(v) = 'VARCHAR' AND json_extract_string(v, '$') = '')
           OR (json_type(v) = 'ARRAY' AND json_array_length(v) = 0)
           OR (json_type(v) = 'OBJECT' AND len(json_keys(v)) = 0)) AS f
  FROM typed),
coerced AS (
  SELECT *,
         list_transform(list_zip(vs, f), lambda t:
           CASE WHEN t[2] THEN 0.0::DOUBLE
                WHEN json_type(t[1]) = 'BOOLEAN' THEN 1.0::DOUBLE
                WHEN json_type(t[1]) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(t[1]::VARCHAR AS DOUBLE)
                WHEN json_type(t[1]) = 'VARCHAR'
                     AND regexp_matches(regexp_replace(json_extract_string(t[1], '$'), '^\s+|\s+$', '', 'g'),
                                        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN TRY_CAST(regexp_replace(json_extract_string(t[1], '$'), '^\s+|\s+$', '', 'g') AS DOUBLE)
                WHEN json_type(t[1]) = 'VARCHAR'
                     AND regexp_matches(lower(regexp_replace(json_extract_string(t[1], '$'), '^\s+|\s+$', '', 'g')),
                                        '^[+-]?(nan|inf|infinity)$')
                  THEN CASE WHEN lower(json_extract_string(t[1], '$')) LIKE '%nan%' THEN 'nan'::DOUBLE
                            WHEN regexp_replace(json_extract_string(t[1], '$'), '^\s+', '', 'g') LIKE '-%' THEN '-inf'::DOUBLE
                            ELSE 'inf'::DOUBLE END
           END) AS c
  FROM falsy),
records AS (
  SELECT dt, batch_id, fetched_at, pos, kind, e,
         kind = 'object' AND NOT f[1] AS kept,
         CASE WHEN v_id IS NULL OR json_type(v_id) = 'NULL' THEN NULL
              WHEN json_type(v_id) = 'VARCHAR' THEN json_extract_string(v_id, '$') ELSE v_id::VARCHAR END AS coin_id,
         CASE WHEN v_symbol IS NULL OR json_type(v_symbol) = 'NULL' THEN NULL
              WHEN json_type(v_symbol) = 'VARCHAR' THEN json_extract_string(v_symbol, '$') ELSE v_symbol::VARCHAR END AS symbol,
         CASE WHEN v_name IS NULL OR json_type(v_name) = 'NULL' THEN NULL
              WHEN json_type(v_name) = 'VARCHAR' THEN json_extract_string(v_name, '$') ELSE v_name::VARCHAR END AS name,
         c[2] AS price_usd, c[3] AS market_cap_usd, c[4] AS volume_24h_usd, c[5] AS price_change_24h_pct,
         c[2] IS NOT NULL AND c[3] IS NOT NULL AND c[4] IS NOT NULL AND c[5] IS NOT NULL AS convertible,
         v_price, v_cap, v_volume, v_change, v_id
  FROM coerced)
SELECT r.*,
       count(*) FILTER (WHERE kept AND NOT convertible) OVER (PARTITION BY batch_id) AS bad_records
FROM records r
