-- Gold after replaying bronze one date at a time: the same rows as one backfill.
WITH silver AS ({{bronze_to_silver}})
{{_gold_of_silver}}
