"""Fill the gaps of silver from a second collector's payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.operators.loading import latest_per_key
from coinstack.operators.payloads import CLEAN_COLUMNS
from coinstack.plans.common import REPLAY_RUN_TS, stamp
from coinstack.plans.gold import rebuild_gold
from coinstack.plans.jobs import save_reports, seeded_run
from coinstack.plans.silver import LoadResult, quarantine_of, records_of, empty_dates_of, stage_records
from coinstack.sources.tables import DatedTable, read_input

ARCHIVE_SOURCE = "archive"


def fill_silver_gaps(
    silver: DatedTable, payloads: DataFrame, work_dir: str, run_ts=None, source: str = ARCHIVE_SOURCE
) -> LoadResult:
    """Insert the (coin_id, date) keys that ``silver`` lacks; stored rows are never touched.

    Payloads are cleaned as for any load, and the latest record of a key is taken.  New
    rows go into new files beside the stored ones, so no file of the table is rewritten.
    A repeated or resumed run finds the keys that are still missing and adds only those.
    The result lists rows added per date and the rejected payloads.
    """
    spark = payloads.sparkSession
    records = stage_records(payloads, f"{work_dir}/records")
    rows = records_of(records).select(*CLEAN_COLUMNS, "fetched_at")
    winners = latest_per_key(rows, ["fetched_at", "batch_id", "pos"])
    stored = silver.read_partitions(silver.touched_partitions(rows)).select(*schemas.KEY)
    missing = winners.join(stored, list(schemas.KEY), "left_anti").select(
        "coin_id", "symbol", "name", "date", *schemas.MEASURES, F.lit(source).alias("source"), stamp(run_ts).alias("ingested_at")
    )
    silver.stage(missing, f"{work_dir}/missing")
    added = silver.read_staged(f"{work_dir}/missing")
    silver.append(added)
    return LoadResult(
        applied=added.groupBy("date").agg(F.count("*").alias("rows_added")),
        quarantine=quarantine_of(records),
        empty_dates=empty_dates_of(records),
        touched=added.select(*schemas.KEY),
    )


def repair_silver_job(
    spark: SparkSession, data_dir: str, run_ts: str = REPLAY_RUN_TS, source: str = ARCHIVE_SOURCE
) -> DataFrame:
    """Fill the stored silver from ``archive_payloads``, then rebuild gold; returns the silver table."""
    run = seeded_run(spark, data_dir, "repair-silver")
    result = fill_silver_gaps(
        run.silver, read_input(spark, data_dir, "archive_payloads"), run.path("staging/repair"), run_ts, source
    )
    save_reports(run, result)
    rebuild_gold(run.silver.read(), run.gold, run_ts)
    return run.silver.read()
