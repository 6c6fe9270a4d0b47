"""Loads into the silver table: upserts, bronze to silver, rebuilds.

Every load follows the same safe sequence:

1. reduce the incoming rows to one per key (the latest by the load's order)
   and stage them, which also cuts their lineage;
2. check the staged keys (no NULLs, no repeats) and stop before writing if a
   check fails;
3. merge the staged rows into the stored rows of the touched dates only;
4. stage the merged dates, then publish them over the table's partitions.

A failure before step 4 leaves the table untouched; a failure during the
publish can be finished by publishing the staged copy again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.operators.loading import LoadCheckError, check_keys_not_null, count_loaded_rows, latest_per_key
from coinstack.operators.merge import merge_by_key
from coinstack.operators.payloads import CLEAN_COLUMNS, clean_rows_of, record_rows
from coinstack.plans.common import stamp
from coinstack.sources.tables import DatedTable, date_range_filter


@dataclass
class LoadResult:
    """What a load did, as DataFrames over its staged outputs."""

    applied: DataFrame  # rows applied per batch (or per date)
    quarantine: DataFrame | None = None  # rejected batches with their reason
    empty_dates: DataFrame | None = None  # dates whose input yielded no rows
    touched: DataFrame | None = None  # keys the load inserted or updated


def validate_keys(rows: DataFrame, keys: tuple[str, ...] = schemas.KEY) -> None:
    """Raise :class:`LoadCheckError` if a key column is NULL or a key repeats."""
    check_and_locate(rows, None, keys)


def check_and_locate(rows: DataFrame, table: DatedTable | None, keys: tuple[str, ...] = schemas.KEY) -> dict:
    """Check the keys of staged rows and count the rows of each table partition, in one job.

    Raises :class:`LoadCheckError` on a NULL key column or a repeated key.
    The result is bounded by the table's partition count.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    part = table.partition_value() if table is not None else F.lit(None)
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.first(part).alias("p"))
    counted = per_key.groupBy("p").agg(
        F.count_if(null_key).alias("null_keys"), F.max("n").alias("max_repeat"), F.sum("n").alias("rows")
    ).collect()
    if any(r["null_keys"] for r in counted):
        raise LoadCheckError("rows with a NULL key column")
    if any(r["max_repeat"] > 1 for r in counted):
        raise LoadCheckError("a key occurs more than once")
    return {r["p"]: r["rows"] for r in counted}


def merge_into_silver(
    silver: DatedTable,
    winners: DataFrame,
    work_dir: str,
    run_ts=None,
    source: str = schemas.DEFAULT_SOURCE,
    before_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Upsert rows with unique keys into ``silver``; returns the staged incoming rows.

    ``before_publish`` is called with the staged merged folder once it is
    complete, before any table partition is replaced (to record progress).

    Matched keys take symbol, name and the four measures (NULLs included),
    keep their stored source and get ``ingested_at = run_ts``; new keys get
    source ``source`` and ``run_ts``; stored-only keys are untouched.
    """
    spark = winners.sparkSession
    incoming_path = f"{work_dir}/incoming"
    winners.write.mode("errorifexists").parquet(incoming_path)
    staged = spark.read.parquet(incoming_path)
    touched = check_and_locate(staged, silver)
    if not touched:
        return staged
    stored = silver.read_partitions(list(touched))
    ts = stamp(run_ts)
    merged = merge_by_key(
        stored,
        staged,
        schemas.KEY,
        list(schemas.SILVER_COLUMNS),
        list(schemas.SILVER_UPDATED),
        on_insert={"source": F.lit(source), "ingested_at": ts},
        on_match={"ingested_at": ts},
    )
    merged_path = f"{work_dir}/merged"
    silver.stage(merged, merged_path)
    if before_publish is not None:
        before_publish(merged_path)
    silver.publish_staged(merged_path, max(touched.values()))
    return staged


def stage_daily_loads(
    silver: DatedTable, winners: DataFrame, work_dir: str, run_times: DataFrame, source: str = schemas.DEFAULT_SOURCE
) -> dict[date, tuple[str, int]]:
    """Prepare a load of its own for every date of ``winners``, in one pass over all of them.

    Each date's load follows the rules of :func:`merge_into_silver` and takes its run
    time from ``run_times(date, ingested_at)``.  As a load changes its own date only, none
    depends on another.  Returns each date's staged folder, for
    :meth:`~coinstack.sources.tables.DatedTable.publish_staged`, and the rows that
    the date brings; the table is left as it is.
    """
    winners.join(F.broadcast(run_times), "date").write.mode("errorifexists").parquet(f"{work_dir}/incoming")
    staged = winners.sparkSession.read.parquet(f"{work_dir}/incoming")
    touched = check_and_locate(staged, silver)
    if not touched:
        return {}
    merged = merge_by_key(
        silver.read_partitions(list(touched)),
        staged,
        schemas.KEY,
        list(schemas.SILVER_COLUMNS),
        [*schemas.SILVER_UPDATED, "ingested_at"],
        on_insert={"source": F.lit(source)},
    )
    silver.stage_each_partition(merged, f"{work_dir}/merged", max(touched.values()))
    return {d: (f"{work_dir}/merged/part={d.isoformat()}", touched[d]) for d in sorted(touched)}


def upsert_silver(
    silver: DatedTable,
    updates: DataFrame,
    work_dir: str,
    run_ts=None,
    source: str = schemas.DEFAULT_SOURCE,
) -> LoadResult:
    """Apply loader rows (batch_id, pos, key, values, loaded_at) to ``silver``.

    A batch holding any NULL key is quarantined whole.  Among the rest, the
    latest ``(loaded_at, batch_id, pos)`` per key wins.
    """
    quarantine = check_keys_not_null(updates).withColumn("reason", F.lit("null_key"))
    accepted = updates.join(quarantine.select("batch_id"), "batch_id", "left_anti")
    winners = latest_per_key(accepted, ["loaded_at", "batch_id", "pos"])
    staged = merge_into_silver(silver, winners, work_dir, run_ts, source)
    applied = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_applied"))
    return LoadResult(applied=applied, quarantine=quarantine, touched=staged.select(*schemas.KEY))


def stage_records(payloads: DataFrame, path: str) -> DataFrame:
    """Parse every payload once and stage its element rows and verdicts (no bodies).

    The staged rows are partitioned by the month of ``dt`` (column
    ``dt_month``), so a step that handles one date (a day-by-day or resumable
    backfill) reads one month's folder, not the whole range, while a range of
    many dates still makes few folders.

    Payloads are spread over the cores first.  Parsing is the costly step, and bodies
    compress so well that a few files, each read by one task, can hold very many.
    """
    tasks = 4 * payloads.sparkSession.sparkContext.defaultParallelism
    records = record_rows(payloads.repartition(tasks)).withColumn("dt_month", F.trunc("dt", "month"))
    records.hint("rebalance", "dt_month").write.mode("errorifexists").partitionBy("dt_month").parquet(path)
    return payloads.sparkSession.read.schema(records.schema).parquet(path).select(*records.columns)


def records_in_range(records: DataFrame, start=None, end=None) -> DataFrame:
    """Staged records of a dt range, pruned to the month folders it spans."""
    out = records.where(date_range_filter("dt", start, end))
    if "dt_month" in records.columns:
        if start is not None:
            out = out.where(F.col("dt_month") >= F.trunc(F.lit(start).cast("date"), "month"))
        if end is not None:
            out = out.where(F.col("dt_month") <= F.trunc(F.lit(end).cast("date"), "month"))
    return out


def records_of(records: DataFrame, extra: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """Cleaned rows of the accepted payloads in staged element rows."""
    return clean_rows_of(records, extra)


def quarantine_of(records: DataFrame) -> DataFrame:
    """Rejected payloads in staged element rows: batch_id, dt, reason, bad_records."""
    return (
        records.where(F.col("reason").isNotNull())
        .groupBy("batch_id", "dt", "reason")
        .agg(F.max("bad_records").alias("bad_records"))
    )


def empty_dates_of(records: DataFrame) -> DataFrame:
    """Dates with payloads but no cleaned row: dt, payloads, rejected."""
    return (
        records.groupBy("dt")
        .agg(
            F.count_distinct("batch_id").alias("payloads"),
            F.count_if(F.col("kept") & F.col("reason").isNull()).alias("kept"),
            F.count_distinct(F.when(F.col("reason").isNotNull(), F.col("batch_id"))).alias("rejected"),
        )
        .where(F.col("kept") == 0)
        .select("dt", "payloads", "rejected")
    )


def result_of(records: DataFrame) -> LoadResult:
    """Reports on staged element rows: rows per date, rejected payloads, dates without rows."""
    return LoadResult(count_loaded_rows(records_of(records)), quarantine_of(records), empty_dates_of(records))


def bronze_to_silver(
    silver: DatedTable,
    payloads: DataFrame,
    work_dir: str,
    start=None,
    end=None,
    run_ts=None,
    source: str = schemas.DEFAULT_SOURCE,
    records: DataFrame | None = None,
    before_publish: Callable[[str], None] | None = None,
) -> LoadResult:
    """Clean the payloads of a date range and upsert them into ``silver``.

    Rejected payloads are quarantined with their reason; dates whose payloads
    yield no row are reported and left untouched.  Where several records
    share a key, the latest ``(fetched_at, batch_id, pos)`` wins.
    """
    if records is None:
        records = stage_records(payloads.where(date_range_filter("dt", start, end)), f"{work_dir}/records")
    else:
        records = records_in_range(records, start, end)
    rows = records_of(records)
    winners = latest_per_key(rows.select(*CLEAN_COLUMNS, "fetched_at"), ["fetched_at", "batch_id", "pos"])
    staged = merge_into_silver(silver, winners, work_dir, run_ts, source, before_publish)
    return replace(result_of(records), touched=staged.select(*schemas.KEY))


def rebuild_silver_from_bronze(
    silver: DatedTable,
    payloads: DataFrame,
    work_dir: str,
    run_ts=None,
    source: str = schemas.DEFAULT_SOURCE,
) -> LoadResult:
    """Replace silver whole with the latest cleaned record per key over all payloads.

    The new table is fully staged before the old one is replaced, so a failed
    rebuild leaves the stored silver as it was.
    """
    records = stage_records(payloads, f"{work_dir}/records")
    rows = records_of(records)
    winners = latest_per_key(rows.select(*CLEAN_COLUMNS, "fetched_at"), ["fetched_at", "batch_id", "pos"])
    rebuilt = winners.select(
        "coin_id",
        "symbol",
        "name",
        "date",
        *schemas.MEASURES,
        F.lit(source).alias("source"),
        stamp(run_ts).alias("ingested_at"),
    )
    silver.replace_all(rebuilt, f"{work_dir}/rebuilt")
    return result_of(records)


def seed_silver(silver: DatedTable, stored: DataFrame, work_dir: str | None = None) -> DatedTable:
    """Fill a new, empty silver table with the rows of an existing silver-shaped table."""
    silver.load_initial(stored.select(*schemas.SILVER_COLUMNS))
    return silver
