"""Named silver and gold tables and their column defaults."""

from __future__ import annotations

import uuid

from coinstack import schemas
from coinstack.sources.catalog import create_named_tables


def test_left_out_columns_take_defaults_and_nulls_stay(spark, tmp_path):
    name = uuid.uuid4().hex
    silver, gold = f"silver_{name}", f"gold_{name}"
    for _ in range(2):  # the second time changes nothing
        create_named_tables(spark, silver, gold, f"{tmp_path}/it's")
        spark.sql(f"INSERT INTO `{silver}` (coin_id, date, price_usd) VALUES ('a', DATE '2024-01-01', 1.0)")
        spark.sql(f"INSERT INTO `{silver}` (coin_id, date, source, ingested_at) VALUES ('b', DATE '2024-01-01', NULL, NULL)")
        spark.sql(f"INSERT INTO `{gold}` (coin_id, date) VALUES ('a', DATE '2024-01-01')")
    rows = spark.table(f"`{silver}`").collect()
    assert spark.table(f"`{silver}`").columns == list(schemas.SILVER_COLUMNS)
    assert sorted((r.coin_id, r.price_usd, r.source, r.ingested_at is None) for r in rows if r.coin_id == "a") == [("a", 1.0, "market-api", False)] * 2
    assert [(r.price_usd, r.source, r.ingested_at) for r in rows if r.coin_id == "b"] == [(None, None, None)] * 2
    assert spark.table(f"`{gold}`").where("updated_at IS NULL").count() == 0
