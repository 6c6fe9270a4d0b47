"""End-to-end jobs over a folder of stored tables.

Each job takes a session and a folder of input tables, writes its tables
(silver, gold, bronze, quarantine, reports) under a fresh folder inside the
shared work folder (``spark.checkpoint.dir``), and returns the table it
produced, read back from storage.  The stored silver is the folder's
``daily_market`` table; bronze is its ``market_payloads`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coinstack import schemas
from coinstack.operators.payloads import CLEAN_COLUMNS
from coinstack.operators.quotes import quotes_to_silver_rows
from coinstack.plans import silver as silver_jobs
from coinstack.plans.common import REPLAY_RUN_TS
from coinstack.plans.gold import rebuild_gold
from coinstack.session import configure, new_run_dir
from coinstack.sources import bronze
from coinstack.sources.tables import DatedTable, create_tables, date_range_filter, read_input


@dataclass
class Run:
    """The folders of one job run."""

    root: str
    silver: DatedTable
    gold: DatedTable

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def start_run(spark: SparkSession, label: str) -> Run:
    configure(spark)
    root = new_run_dir(spark, label)
    silver, gold = create_tables(spark, f"{root}/silver", f"{root}/gold")
    return Run(root, silver, gold)


def save_reports(run: Run, result: silver_jobs.LoadResult, step: str = "load") -> None:
    """Write a load's quarantine and reports beside its tables."""
    result.applied.write.mode("overwrite").parquet(run.path(f"reports/{step}/applied"))
    if result.quarantine is not None:
        result.quarantine.write.mode("overwrite").parquet(run.path(f"reports/{step}/quarantine"))
    if result.empty_dates is not None:
        result.empty_dates.write.mode("overwrite").parquet(run.path(f"reports/{step}/empty_dates"))


def seeded_run(spark: SparkSession, data_dir: str, label: str) -> Run:
    run = start_run(spark, label)
    silver_jobs.seed_silver(run.silver, read_input(spark, data_dir, "daily_market"), run.path("staging/seed"))
    return run


def upsert_silver_job(
    spark: SparkSession, data_dir: str, run_ts: str = REPLAY_RUN_TS, source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    """Merge ``market_updates`` into the stored silver; returns the silver table."""
    run = seeded_run(spark, data_dir, "upsert-silver")
    result = silver_jobs.upsert_silver(
        run.silver, read_input(spark, data_dir, "market_updates"), run.path("staging/upsert"), run_ts, source
    )
    save_reports(run, result)
    return run.silver.read()


def bronze_to_silver_job(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    run_ts: str = REPLAY_RUN_TS,
    source: str = schemas.DEFAULT_SOURCE,
) -> DataFrame:
    """Clean bronze payloads of [start, end] and upsert them into the stored silver."""
    run = seeded_run(spark, data_dir, "bronze-to-silver")
    result = silver_jobs.bronze_to_silver(
        run.silver,
        read_input(spark, data_dir, "market_payloads"),
        run.path("staging/load"),
        start,
        end,
        run_ts,
        source,
    )
    save_reports(run, result)
    return run.silver.read()


def rebuild_silver_job(
    spark: SparkSession, data_dir: str, run_ts: str = REPLAY_RUN_TS, source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    """Rebuild silver from all bronze payloads, ignoring stored silver rows."""
    run = seeded_run(spark, data_dir, "rebuild-silver")
    result = silver_jobs.rebuild_silver_from_bronze(
        run.silver, read_input(spark, data_dir, "market_payloads"), run.path("staging/rebuild"), run_ts, source
    )
    save_reports(run, result)
    return run.silver.read()


def quotes_to_silver_job(
    spark: SparkSession, data_dir: str, run_ts: str = REPLAY_RUN_TS, source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    """Reduce intraday quotes to daily snapshots and upsert them into the stored silver."""
    run = seeded_run(spark, data_dir, "quotes-to-silver")
    rows = quotes_to_silver_rows(read_input(spark, data_dir, "market_quotes"))
    silver_jobs.merge_into_silver(run.silver, rows, run.path("staging/quotes"), run_ts, source)
    return run.silver.read()


def correct_and_refresh_gold_job(
    spark: SparkSession, data_dir: str, run_ts: str = REPLAY_RUN_TS, source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    """Apply late corrections (``market_updates``) to silver, then recompute gold."""
    run = seeded_run(spark, data_dir, "correct-and-refresh")
    result = silver_jobs.upsert_silver(
        run.silver, read_input(spark, data_dir, "market_updates"), run.path("staging/upsert"), run_ts, source
    )
    save_reports(run, result)
    rebuild_gold(run.silver.read(), run.gold, run_ts)
    return run.gold.read()


def backfill_date_range_job(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    run_ts: str = REPLAY_RUN_TS,
    source: str = schemas.DEFAULT_SOURCE,
) -> DataFrame:
    """Reprocess stored bronze of [start, end] into silver, then rebuild gold; nothing is fetched."""
    run = seeded_run(spark, data_dir, "backfill")
    result = silver_jobs.bronze_to_silver(
        run.silver,
        read_input(spark, data_dir, "market_payloads"),
        run.path("staging/load"),
        start,
        end,
        run_ts,
        source,
    )
    save_reports(run, result)
    rebuild_gold(run.silver.read(), run.gold, run_ts)
    return run.gold.read()


def land_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every stored payload in a bronze folder partitioned by dt; returns the folder's rows."""
    configure(spark)
    path = f"{new_run_dir(spark, 'bronze')}/payloads"
    bronze.land_payloads(read_input(spark, data_dir, "market_payloads"), path)
    return bronze.scan_bronze(spark, path)


def land_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every fetch's metadata, access keys redacted; returns the folder's rows."""
    configure(spark)
    path = f"{new_run_dir(spark, 'bronze')}/meta"
    bronze.land_metadata(read_input(spark, data_dir, "fetch_meta"), path)
    return bronze.scan_metadata(spark, path)


def scan_bronze_range_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The stored payloads of the dates in [start, end]; the range reaches the scan."""
    configure(spark)
    return read_input(spark, data_dir, "market_payloads").where(date_range_filter("dt", start, end))


def clean_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every stored payload; rejected batches go to the run's quarantine with their reason."""
    configure(spark)
    root = new_run_dir(spark, "clean-payloads")
    records = silver_jobs.stage_records(read_input(spark, data_dir, "market_payloads"), f"{root}/records")
    silver_jobs.quarantine_of(records).write.parquet(f"{root}/reports/quarantine")
    return silver_jobs.records_of(records, ()).select(*CLEAN_COLUMNS)


def day_by_day_backfill_job(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    run_ts: str = REPLAY_RUN_TS,
    source: str = schemas.DEFAULT_SOURCE,
) -> DataFrame:
    """Replay bronze one date at a time into the stored silver (each date stamped the
    morning after it), then rebuild gold once."""
    from coinstack.plans.backfill import day_by_day_backfill

    run = seeded_run(spark, data_dir, "day-by-day")
    result = day_by_day_backfill(
        run.silver,
        run.gold,
        read_input(spark, data_dir, "market_payloads"),
        run.path("staging/days"),
        start,
        end,
        final_run_ts=run_ts,
        source=source,
    )
    save_reports(run, result, "daily-steps")
    return run.gold.read()


def daily_market_run_job(
    spark: SparkSession, data_dir: str, run_date=None, run_ts: str = REPLAY_RUN_TS,
    source: str = schemas.DEFAULT_SOURCE,
) -> DataFrame:
    """Run one snapshot day end to end against the stored silver and return gold.

    Without ``run_date`` the latest snapshot date whose payloads yield rows is run.
    """
    from coinstack.plans.backfill import daily_run, latest_loadable_date

    run = seeded_run(spark, data_dir, "daily-run")
    payloads = read_input(spark, data_dir, "market_payloads")
    if run_date is None:
        run_date = latest_loadable_date(payloads)
    daily_run(
        run.silver,
        run.gold,
        payloads,
        read_input(spark, data_dir, "fetch_meta"),
        run.path("bronze"),
        run.path("staging/daily"),
        run_date,
        run_ts,
        source,
    )
    return run.gold.read()
