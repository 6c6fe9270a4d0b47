-- Metadata rows with the access key value replaced by REDACTED.
SELECT dt, batch_id, mode, requested_at_utc, status_code,
       regexp_replace(url, '([?&]x_demo_key=)[^&]*', '\1REDACTED', 'g') AS url,
       loaded_from, coins
FROM fetch_meta
