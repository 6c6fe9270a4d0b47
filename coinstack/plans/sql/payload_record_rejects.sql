-- Elements the cleaning drops, with the reason.
SELECT batch_id, dt, pos, CASE WHEN kind <> 'object' THEN 'not_object' ELSE 'bad_id' END AS reason
FROM ({{_payload_elements}}) WHERE NOT kept
