"""Fixed schemas of the bronze, silver and gold tables and the feed tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ("coin_id", "date")

# Feed field -> silver column, for the four measures the silver table keeps.
MEASURE_FIELDS = (
    ("current_price", "price_usd"),
    ("market_cap", "market_cap_usd"),
    ("total_volume", "volume_24h_usd"),
    ("price_change_percentage_24h", "price_change_24h_pct"),
)
MEASURES = tuple(col for _, col in MEASURE_FIELDS)

# Columns an upsert replaces on a matched key (source is kept, ingested_at refreshed).
SILVER_UPDATED = ("symbol", "name") + MEASURES

DEFAULT_SOURCE = "market-api"

SILVER = StructType(
    [
        StructField("coin_id", StringType(), False),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("date", DateType(), False),
        StructField("price_usd", DoubleType()),
        StructField("market_cap_usd", DoubleType()),
        StructField("volume_24h_usd", DoubleType()),
        StructField("price_change_24h_pct", DoubleType()),
        StructField("source", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER.fields)

GOLD = StructType(
    [
        StructField("coin_id", StringType(), False),
        StructField("date", DateType(), False),
        StructField("price_usd", DoubleType()),
        StructField("return_1d_pct", DoubleType()),
        StructField("ma_7", DoubleType()),
        StructField("ma_30", DoubleType()),
        StructField("updated_at", TimestampType()),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD.fields)

BRONZE = StructType(
    [
        StructField("dt", DateType(), False),
        StructField("batch_id", LongType(), False),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE.fields)

FETCH_META = StructType(
    [
        StructField("dt", DateType(), False),
        StructField("batch_id", LongType(), False),
        StructField("mode", StringType()),
        StructField("requested_at_utc", TimestampType()),
        StructField("status_code", IntegerType()),
        StructField("url", StringType()),
        StructField("loaded_from", StringType()),
        StructField("coins", ArrayType(StringType())),
    ]
)
FETCH_META_COLUMNS = tuple(f.name for f in FETCH_META.fields)

UPDATES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("coin_id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("date", DateType()),
        StructField("price_usd", DoubleType()),
        StructField("market_cap_usd", DoubleType()),
        StructField("volume_24h_usd", DoubleType()),
        StructField("price_change_24h_pct", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)
