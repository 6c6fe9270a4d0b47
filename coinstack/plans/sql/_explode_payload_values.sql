-- One row per element of every JSON-array body, with its JSON kind; the element
-- text's number spelling is free, so compare parsed values.
SELECT batch_id, dt, pos, kind, e::VARCHAR AS element FROM ({{_payload_elements}})
