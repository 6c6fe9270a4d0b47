"""Streaming jobs over a folder of stored tables, each run until its source is drained.

The source tables are read as file streams; the jobs write their tables and
checkpoints under a fresh folder of the shared work folder and return the
final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinstack import schemas
from coinstack.plans.common import REPLAY_EARLIER_RUN_TS
from coinstack.plans.gold import rebuild_gold
from coinstack.plans.jobs import seeded_run
from coinstack.session import configure, new_run_dir
from coinstack.sources.tables import is_folder, read_input
from coinstack.streaming import alerts, audit, quotes, silver
from coinstack.streaming.common import stream_table

# Bytes of files that one micro-batch takes: a whole backlog, unless it is very large.
BATCH_SIZE = 4_000_000_000


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    schema = schema or read_input(spark, data_dir, name).schema
    if is_folder(spark, f"{data_dir}/{name}.parquet"):
        return stream_table(spark, f"{data_dir}/{name}.parquet", schema, bytes_per_trigger=BATCH_SIZE)
    return stream_table(spark, data_dir, schema, file_glob=f"{name}.parquet", bytes_per_trigger=BATCH_SIZE)


def stream_latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    run = new_run_dir(spark, "stream-latest-price")
    src = _table_stream(spark, data_dir, "market_quotes")
    return quotes.maintain_latest_prices(src, f"{run}/latest", f"{run}/checkpoint").read()


def stream_daily_closes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    run = new_run_dir(spark, "stream-daily-close")
    src = _table_stream(spark, data_dir, "market_quotes")
    return quotes.maintain_daily_closes(src, f"{run}/closes", f"{run}/checkpoint").read()


def stream_price_alerts_job(
    spark: SparkSession, data_dir: str, percent: float = 5.0, within_seconds: int = 3600
) -> DataFrame:
    """Alerts on price jumps between successive quotes of a coin."""
    configure(spark)
    run = new_run_dir(spark, "stream-price-alerts")
    src = _table_stream(spark, data_dir, "market_quotes")
    return alerts.maintain_price_alerts(src, run, f"{run}/checkpoint", percent, within_seconds).read().drop("date")


def stream_fetch_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    run = new_run_dir(spark, "stream-fetch-audit")
    src = _table_stream(spark, data_dir, "fetch_meta")
    return audit.maintain_fetch_counts(src, f"{run}/counts", f"{run}/checkpoint").read()


def stream_payloads_to_silver_job(
    spark: SparkSession, data_dir: str, source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    run = seeded_run(spark, data_dir, "stream-payloads")
    src = _table_stream(spark, data_dir, "market_payloads")
    silver.stream_payloads_into_silver(src, run.silver, run.path("stream"), run.path("checkpoint"), source)
    return run.silver.read()


def stream_silver_to_gold_job(
    spark: SparkSession, data_dir: str, source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    run = seeded_run(spark, data_dir, "stream-corrections")
    base = read_input(spark, data_dir, "daily_market").select(*schemas.SILVER_COLUMNS)
    rebuild_gold(run.silver.read(), run.gold, REPLAY_EARLIER_RUN_TS)
    src = _table_stream(spark, data_dir, "market_updates", schemas.UPDATES)
    silver.stream_corrections(src, base, run.silver, run.gold, run.path("stream"), run.path("checkpoint"), source)
    return run.gold.read()
