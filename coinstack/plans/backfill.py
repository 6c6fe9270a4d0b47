"""Backfills from stored bronze: day by day, and resumable after an interruption.

Backfills never fetch: they re-read bronze payloads and re-apply the
cleaning and upsert rules, so a backfill can be rerun at any time.  Payloads
of the whole range are parsed once and staged.  A date's payloads only change
that date of silver, so the loads of all dates are prepared together; what is
left to do date by date is to publish each one.
"""

from __future__ import annotations

from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from datetime import date, datetime, timedelta, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.operators.loading import latest_per_key
from coinstack.operators.payloads import CLEAN_COLUMNS, clean_records, record_rows
from coinstack.plans.common import stamp
from coinstack.plans.gold import rebuild_gold
from coinstack.plans.silver import (
    LoadResult,
    bronze_to_silver,
    quarantine_of,
    records_of,
    result_of,
    stage_daily_loads,
    stage_records,
)
from coinstack.sources.tables import DatedTable, date_range_filter, list_names, read_marker, write_marker

# Dates that a resumable backfill publishes side by side: each is a small job that mostly waits.
PUBLISHED_AT_ONCE = 8


def dates_in(payloads: DataFrame, start=None, end=None) -> list[date]:
    """Snapshot dates with payloads in [start, end], ascending (one value per day)."""
    rows = payloads.where(date_range_filter("dt", start, end)).select("dt").distinct().collect()
    return sorted(r[0] for r in rows)


def latest_loadable_date(payloads: DataFrame) -> date | None:
    """The latest snapshot date whose payloads yield rows; only dates from it on are parsed."""
    for d in reversed(dates_in(payloads)):
        if not clean_records(payloads.where(F.col("dt") == F.lit(d))).isEmpty():
            return d
    return None


def day_after(d: date) -> str:
    """A run time for date ``d``: midnight UTC of the next day."""
    return (datetime(d.year, d.month, d.day) + timedelta(days=1)).strftime("%Y-%m-%d %H:%M:%S")


def daily_loads(
    silver: DatedTable, records: DataFrame, dates: list[date], work_dir: str, run_ts_for, source: str
) -> dict[date, tuple[str, int]]:
    """Prepare the load of each of these dates from staged records: see :func:`stage_daily_loads`."""
    if not dates:
        return {}
    rows = records_of(records.where(F.col("dt").isin(dates)))
    winners = latest_per_key(rows.select(*CLEAN_COLUMNS, "fetched_at"), ["fetched_at", "batch_id", "pos"])
    times = silver.spark.createDataFrame([(d, run_ts_for(d)) for d in dates], "date date, run_ts string")
    times = times.select("date", F.coalesce(stamp(F.col("run_ts")), stamp(None)).alias("ingested_at"))
    return stage_daily_loads(silver, winners, work_dir, times, source)


def day_by_day_backfill(
    silver: DatedTable,
    gold: DatedTable,
    payloads: DataFrame,
    work_dir: str,
    start=None,
    end=None,
    run_ts_for=day_after,
    final_run_ts=None,
    source: str = schemas.DEFAULT_SOURCE,
) -> LoadResult:
    """Load bronze one date at a time in ascending order, writing silver after each date.

    Step ``d`` applies bronze to silver over ``[d, d]`` with run time
    ``run_ts_for(d)`` (text in UTC, or None for now); gold is rebuilt once at the
    end with ``final_run_ts``.
    """
    records = stage_records(payloads.where(date_range_filter("dt", start, end)), f"{work_dir}/records")
    loads = daily_loads(silver, records, dates_in(records, start, end), f"{work_dir}/days", run_ts_for, source)
    for folder, rows in loads.values():
        silver.publish_staged(folder, rows, True)
    rebuild_gold(silver.read(), gold, final_run_ts)
    return result_of(records)


def resumable_backfill(
    silver: DatedTable,
    gold: DatedTable,
    payloads: DataFrame,
    work_dir: str,
    start=None,
    end=None,
    run_ts=None,
    source: str = schemas.DEFAULT_SOURCE,
) -> None:
    """A backfill that records its progress under ``work_dir`` and resumes where it stopped.

    Each date is staged in full before any silver partition is replaced, and a
    marker records the staged copy; a second marker records the date as done.
    A few dates are published side by side, each by a job of its own.
    On restart, done dates are skipped.  Partitions that an interrupted publish
    removed come back from their staged copy; then the dates left are merged anew into
    the table as it is now, so rows that other loads wrote before the restart stay.  No date
    is lost, doubled or half written.  Gold is rebuilt once every date is done.
    Restart with the same ``work_dir`` and parameters.  Rejected payloads and dates
    without rows are listed in its ``quarantine`` and ``empty_dates`` folders.
    """
    spark = payloads.sparkSession
    progress = f"{work_dir}/progress"
    if read_marker(spark, f"{progress}/records.staged") is None:
        attempt = f"{work_dir}/records/attempt-{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
        stage_records(payloads.where(date_range_filter("dt", start, end)), attempt)
        write_marker(spark, f"{progress}/records.staged", attempt)
    staged_schema = record_rows(payloads).withColumn("dt_month", F.trunc("dt", "month")).schema
    records = spark.read.schema(staged_schema).parquet(read_marker(spark, f"{progress}/records.staged"))
    done = set(list_names(spark, f"{progress}/done"))
    left = [d for d in dates_in(records, start, end) if d.isoformat() not in done]
    stored = set(list_names(spark, silver.path))
    for name in sorted(set(list_names(spark, f"{progress}/staged")) - done):
        if f"{silver.partition}={name}" not in stored:
            silver.restore_missing(read_marker(spark, f"{progress}/staged/{name}"))
    attempt = f"{work_dir}/days/attempt-{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    loads = daily_loads(silver, records, left, attempt, lambda d: run_ts, source)

    def publish(d: date) -> None:
        name = d.isoformat()
        if d in loads:
            folder, rows = loads[d]
            write_marker(spark, f"{progress}/staged/{name}", folder)
            silver.publish_staged(folder, rows, True)
        write_marker(spark, f"{progress}/done/{name}")

    with ThreadPoolExecutor(PUBLISHED_AT_ONCE) as pool:
        published = [pool.submit(inheritable_thread_target(spark)(publish), d) for d in left]
        wait(published, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)  # after a failure, no further date is begun
    for outcome in published:
        if not outcome.cancelled():
            outcome.result()
    result = result_of(records)
    result.quarantine.write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    result.empty_dates.write.mode("overwrite").parquet(f"{work_dir}/empty_dates")
    rebuild_gold(silver.read(), gold, run_ts)


class EmptyLoadError(RuntimeError):
    """A daily run's payloads yielded no cleaned rows; silver and gold are unchanged."""


def daily_run(
    silver: DatedTable,
    gold: DatedTable,
    payloads: DataFrame,
    meta: DataFrame,
    bronze_root: str,
    work_dir: str,
    run_date,
    run_ts=None,
    source: str = schemas.DEFAULT_SOURCE,
) -> LoadResult:
    """Run one snapshot day: land bronze, clean and upsert silver, check, rebuild gold.

    ``payloads`` and ``meta`` are the day's fetched responses and their
    metadata.  Bronze is landed first (replacing the day), and rejected payloads are
    listed under ``work_dir/quarantine``.  If the day yields no cleaned row,
    :class:`EmptyLoadError` is raised then, before silver or gold change.
    """
    from coinstack.sources import bronze

    spark = payloads.sparkSession
    day = F.lit(run_date).cast("date")
    bronze.land_payloads(payloads.where(F.col("dt") == day), f"{bronze_root}/payloads")
    bronze.land_metadata(meta.where(F.col("dt") == day), f"{bronze_root}/meta")
    landed = bronze.scan_bronze(spark, f"{bronze_root}/payloads", run_date, run_date)
    records = stage_records(landed, f"{work_dir}/records")
    quarantine_of(records).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    kept = records.where(F.col("reason").isNull() & F.col("kept")).limit(1).count()
    if kept == 0:
        raise EmptyLoadError(f"snapshot date {run_date} yielded no rows")
    result = bronze_to_silver(
        silver, landed, f"{work_dir}/load", run_date, run_date, run_ts, source, records=records
    )
    rebuild_gold(silver.read(), gold, run_ts)
    return result
