"""Streams that keep silver (and gold) current as payloads or corrections arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from coinstack import schemas
from coinstack.operators.loading import latest_per_key
from coinstack.operators.merge import merge_by_key
from coinstack.operators.payloads import CLEAN_COLUMNS
from coinstack.plans.common import stamp
from coinstack.plans.gold import replace_coin_tails
from coinstack.plans.silver import merge_into_silver, quarantine_of, records_of, stage_records
from coinstack.plans.tails import recent_metrics, tail_table
from coinstack.sources.tables import DatedTable, list_names
from coinstack.streaming.common import run_to_end


# Which fetch a key's silver row was taken from.
TAKEN = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("batch_id", LongType()),
        StructField("pos", IntegerType()),
    ]
)
FETCH_ORDER = ["fetched_at", "batch_id", "pos"]


def stream_payloads_into_silver(
    payload_stream: DataFrame,
    silver: DatedTable,
    work_dir: str,
    checkpoint_root: str,
    source: str = schemas.DEFAULT_SOURCE,
) -> None:
    """Clean payloads as they land and keep ``silver`` upserted, until the source is drained.

    Every micro-batch is parsed once.  Its rejected payloads go to the ``quarantine``
    folder, each listed once; the latest record of each key is merged into silver.  A log
    by month keeps which fetch each key was taken from, so an older fetch arriving late
    never overrides a newer one.  A micro-batch that is repeated after a failure merges
    the same records again and may log them twice, which changes no result.
    """
    taken = DatedTable(silver.spark, f"{work_dir}/taken", TAKEN).create_if_absent()
    quarantine = f"{work_dir}/quarantine"

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = silver.spark
        attempt = f"{work_dir}/epochs/{epoch:010d}-{uuid.uuid4().hex[:8]}"
        schema = stage_records(batch, f"{attempt}/records").schema
        records = spark.read.schema(schema).parquet(f"{attempt}/records")
        rejected = quarantine_of(records)
        if list_names(spark, quarantine):
            listed = spark.read.schema("batch_id long, epoch long").parquet(quarantine).where(F.col("epoch") < epoch)
            rejected = rejected.join(listed, "batch_id", "left_anti")
        rejected.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{quarantine}/epoch={epoch}")

        latest = latest_per_key(records_of(records).select(*CLEAN_COLUMNS, "fetched_at"), FETCH_ORDER)
        if list_names(spark, taken.path):
            months = taken.touched_partitions(records.select(F.col("dt").alias("date")))
            last = taken.read_partitions(months).groupBy(*schemas.KEY).agg(F.max(F.struct(*FETCH_ORDER)).alias("last"))
            current = F.col("last").isNull() | (F.struct(*FETCH_ORDER) >= F.col("last"))
            latest = latest.join(last, list(schemas.KEY), "left").where(current).drop("last")
        taken.append(merge_into_silver(silver, latest, attempt, None, source))

    run_to_end(payload_stream.writeStream.foreachBatch(apply), f"{checkpoint_root}/silver")


def stream_corrections(
    updates_stream: DataFrame,
    base: DataFrame,
    silver: DatedTable,
    gold: DatedTable,
    work_dir: str,
    checkpoint: str,
    source: str = schemas.DEFAULT_SOURCE,
) -> None:
    """Apply a stream of loader rows to silver and keep gold consistent, until drained.

    ``base`` is the silver the stream started from.  Every micro-batch is
    appended to a log of received rows.  A loader batch with a NULL key is
    rejected whole, even when that row arrives after the batch's other rows:
    the keys of such a batch are recomputed without it.  For each affected key
    the winner is the latest (loaded_at, batch_id, pos) over the whole log,
    applied on top of the base row; gold is then recomputed for the affected
    coins from their earliest affected date.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        cols = [f.name for f in schemas.UPDATES.fields]
        # The log is partitioned by month of the key's date, so the rows of
        # the keys a micro-batch affects are read from their months only.
        (
            batch.select(*cols, F.trunc("date", "month").alias("month"))
            .write.mode("overwrite")
            .partitionBy("month")
            .parquet(f"{work_dir}/log/epoch={epoch}")
        )
        log_schema = StructType(
            schemas.UPDATES.fields + [StructField("month", DateType()), StructField("epoch", LongType())]
        )
        log = spark.read.schema(log_schema).parquet(f"{work_dir}/log")
        has_key = F.col("coin_id").isNotNull() & F.col("date").isNotNull()
        new_bad = batch.where(~has_key).select("batch_id").distinct()
        new_bad.write.mode("overwrite").parquet(f"{work_dir}/rejected/epoch={epoch}")
        rejected = spark.read.schema("batch_id long").parquet(f"{work_dir}/rejected").distinct()
        attempt = f"{work_dir}/epochs/{epoch:010d}-{uuid.uuid4().hex[:8]}"

        affected = batch.where(has_key).select(*schemas.KEY)
        if new_bad.limit(1).count():
            # A batch rejected only now: its earlier rows must be withdrawn.
            # This is the one case that looks through the whole log.
            withdrawn = log.join(new_bad, "batch_id", "left_semi").where(has_key).select(*schemas.KEY)
            affected = affected.union(withdrawn)
        affected.distinct().write.mode("errorifexists").parquet(f"{attempt}/affected")
        affected = spark.read.parquet(f"{attempt}/affected")
        months = [r[0] for r in affected.select(F.trunc("date", "month")).distinct().collect()]
        candidates = (
            log.where(F.col("month").isin(months))
            .select(*cols)
            .where(has_key)
            .join(rejected, "batch_id", "left_anti")
            .join(affected, list(schemas.KEY), "left_semi")
        )
        winners = latest_per_key(candidates, ["loaded_at", "batch_id", "pos"])
        ts = stamp(None)
        base_rows = base.join(affected, list(schemas.KEY), "left_semi")
        rebuilt = merge_by_key(
            base_rows,
            winners,
            schemas.KEY,
            list(schemas.SILVER_COLUMNS),
            list(schemas.SILVER_UPDATED),
            on_insert={"source": F.lit(source), "ingested_at": ts},
            on_match={"ingested_at": ts},
        )
        rebuilt.write.mode("errorifexists").parquet(f"{attempt}/rebuilt")
        rebuilt = spark.read.parquet(f"{attempt}/rebuilt")
        touched = silver.touched_partitions(affected)
        if not touched:
            return
        kept = silver.read_partitions(touched).join(affected, list(schemas.KEY), "left_anti")
        silver.publish_partitions(kept.unionByName(rebuilt), f"{attempt}/silver", touched)

        starts = affected.groupBy("coin_id").agg(F.min("date").alias("start"))
        tails = tail_table(silver, f"{work_dir}/tails")
        refreshed = recent_metrics(silver, tails, affected, f"{attempt}/tails")
        replace_coin_tails(gold, refreshed, starts, f"{attempt}/gold")

    run_to_end(updates_stream.writeStream.foreachBatch(apply), checkpoint)
