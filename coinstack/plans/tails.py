"""Gold refreshes that read new silver only.

A gold row looks back over at most 29 earlier rows of its coin.  The last rows of every
coin are therefore kept in a small table, its tail.  A load of recent dates is refreshed
from the tails and the silver dates from its first one on; older silver is read only for
coins that were corrected further back than their tail reaches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, DoubleType, StringType, StructField, StructType

from coinstack.operators.merge import merge_by_key
from coinstack.operators.metrics import gold_metrics
from coinstack.plans.common import stamp
from coinstack.plans.gold import upsert_gold
from coinstack.sources.tables import DatedTable
from coinstack.streaming.common import VersionedTable

# Rows that a gold row's longest frame needs before it.
CONTEXT_ROWS = 29
# Kept for each coin, so that corrections of the last weeks find their context too.
TAIL_ROWS = 60

_ROWS = ArrayType(StructType([StructField("date", DateType()), StructField("price_usd", DoubleType())]))
TAILS = StructType(
    [StructField("coin_id", StringType()), StructField("complete", BooleanType()), StructField("recent", _ROWS)]
)


def tail_table(silver: DatedTable, path: str) -> VersionedTable:
    """The tails of ``silver`` stored at ``path``; made from all of silver if not there yet."""
    tails = VersionedTable(silver.spark, path, TAILS)
    if not tails.exists():
        tails.replace(_tails_of(silver.read().withColumn("complete", F.lit(True))), 0)
    return tails


def _tails_of(rows: DataFrame) -> DataFrame:
    """The last rows of each coin; ``complete`` if the coin has no others."""
    newest = Window.partitionBy("coin_id").orderBy(F.desc("date"))
    last = rows.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= TAIL_ROWS + 1)
    kept = F.when(F.col("place") <= TAIL_ROWS, F.struct("date", "price_usd"))
    return last.groupBy("coin_id").agg(
        (F.every("complete") & (F.max("place") <= TAIL_ROWS)).alias("complete"), F.sort_array(F.collect_list(kept)).alias("recent")
    )


def recent_metrics(silver: DatedTable, tails: VersionedTable, touched: DataFrame, work_dir: str, run_ts=None) -> DataFrame:
    """Gold rows of the touched coins from each one's earliest touched date on; brings the tails up to date.

    ``touched`` holds the (coin_id, date) keys that changed in ``silver`` since the tails
    were written, removed ones included.  The rows equal those of a full recompute.
    """
    spark = silver.spark
    starts = touched.groupBy("coin_id").agg(F.min("date").alias("start"))
    before = F.filter(F.coalesce("recent", F.array().cast(_ROWS)), lambda r: r["date"] < F.col("start"))
    known = F.coalesce(F.col("complete"), F.lit(True))  # a coin without a tail is new
    starts.join(tails.read(), "coin_id", "left").select(
        "coin_id", "start", known.alias("complete"), before.alias("before"), (known | (F.size(before) >= CONTEXT_ROWS)).alias("near")
    ).write.parquet(f"{work_dir}/starts")
    starts = spark.read.parquet(f"{work_dir}/starts")

    reach = starts.agg(F.min(F.when(F.col("near"), F.col("start"))).alias("near"), F.count_if(~F.col("near")).alias("far")).first()
    columns = ["coin_id", "date", "price_usd", "complete", "start"]
    rows = starts.where("near").select("coin_id", "complete", "start", F.explode("before").alias("r")).select(
        "coin_id", "r.date", "r.price_usd", "complete", "start"
    )
    if reach["near"] is not None:
        rows = rows.union(silver.read(start=reach["near"]).join(starts.where("near"), "coin_id").where("date >= start").select(*columns))
    if reach["far"]:
        far = starts.where("NOT near").select("coin_id", F.lit(True).alias("complete"), "start")
        rows = rows.union(silver.read().join(far, "coin_id").select(*columns))
    rows.write.parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")

    nothing = F.array().cast(_ROWS)
    renewed = starts.select("coin_id").join(_tails_of(rows), "coin_id", "left").select(
        "coin_id", F.coalesce("complete", F.lit(True)).alias("complete"), F.coalesce("recent", nothing).alias("recent")
    )
    names = TAILS.fieldNames()
    tails.replace(merge_by_key(tails.read(), renewed, ("coin_id",), names, names[1:]), 0)
    metrics = gold_metrics(rows, stamp(run_ts))
    return metrics.join(starts.select("coin_id", "start"), "coin_id").where("date >= start").select(metrics.columns)


def refresh_recent_gold(
    silver: DatedTable, gold: DatedTable, tails: VersionedTable, touched: DataFrame, work_dir: str, run_ts=None
) -> None:
    """Bring gold up to date after an upsert that touched these keys of ``silver``."""
    attempt = f"{work_dir}/{uuid.uuid4().hex[:8]}"
    upsert_gold(gold, recent_metrics(silver, tails, touched, f"{attempt}/tails", run_ts), f"{attempt}/gold")
