-- Gold after reprocessing all stored bronze into silver.
WITH silver AS ({{bronze_to_silver}})
{{_gold_of_silver}}
