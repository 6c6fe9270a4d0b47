-- Gold recomputed over silver after the loader corrections are applied.
WITH silver AS ({{upsert_silver}})
{{_gold_of_silver}}
