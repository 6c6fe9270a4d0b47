-- Object elements with their number of distinct top-level keys.
SELECT batch_id, pos, CAST(len(list_distinct(json_keys(e))) AS INTEGER) AS n_fields
FROM ({{_payload_elements}}) WHERE kind = 'object'
