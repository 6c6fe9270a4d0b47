-- Object elements whose id is truthy, with the id's exact text.
SELECT batch_id, pos, coin_id FROM ({{_payload_elements}}) WHERE kept
