"""From the live feed to gold: fetch, land in bronze, clean into silver, rebuild gold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstack.plans.gold import rebuild_gold
from coinstack.plans.silver import bronze_to_silver
from coinstack.sources import bronze
from coinstack.sources.rest import fetch_snapshots
from coinstack.sources.tables import DatedTable


@dataclass
class FetchRun:
    """What a run leaves to look at: answered and failed requests, rejected payloads and dates without rows."""

    answered: DataFrame
    failed: DataFrame
    quarantine: DataFrame
    empty_dates: DataFrame


def fetch_to_gold(
    batches: DataFrame, silver: DatedTable, gold: DatedTable, bronze_root: str, work_dir: str, run_ts=None, **fetching
) -> FetchRun:
    """Fetch dated id batches and carry the responses through silver to gold.

    ``batches`` holds (dt, batch_id, coins), see ``batches_for_dates``; ``fetching``
    goes to ``fetch_snapshots``.  Every request is made once, its outcome written
    down, and only then landed.  A failed request keeps the response that an earlier run
    stored for it, so a run can be repeated until every request has been answered.  A
    date whose requests all failed is listed in ``empty_dates``.  The reports are also
    written under ``work_dir/reports``.
    """
    spark = batches.sparkSession
    silver.create_if_absent()
    gold.create_if_absent()
    fetch_snapshots(batches, **fetching).write.parquet(f"{work_dir}/fetched")
    fetched = spark.read.parquet(f"{work_dir}/fetched")
    answered = fetched.where("body IS NOT NULL").select("dt", "batch_id")
    bronze.add_answers(fetched, bronze_root, f"{work_dir}/landing")

    # Only what this run landed; other responses of the bronze layer are in silver already.
    landed = bronze.scan_bronze(spark, f"{bronze_root}/payloads").join(answered, ["dt", "batch_id"], "left_semi")
    result = bronze_to_silver(silver, landed, f"{work_dir}/load", run_ts=run_ts)
    rebuild_gold(silver.read(), gold, run_ts)
    unanswered = fetched.groupBy("dt").agg(F.count("body").alias("n")).where("n = 0").select("dt")
    run = FetchRun(
        answered,
        fetched.where("error IS NOT NULL").select("dt", "batch_id", "status_code", "coins", "error"),
        result.quarantine,
        result.empty_dates.select(F.col(result.empty_dates.columns[0]).alias("dt")).union(unanswered).distinct(),
    )
    for name, report in vars(run).items():
        report.write.parquet(f"{work_dir}/reports/{name}")
    return run
