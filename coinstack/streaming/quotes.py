"""Streams over intraday quotes: latest price per coin and daily closes.

A restart resumes exactly where the stream stopped, and late rows are never
dropped.  The latest prices are kept in Spark's state store, one entry per coin.
Daily closes count distinct quotes, and a store of every quote seen would outgrow
the executors' memory.  The quotes are therefore kept in a log by day, from which
each micro-batch recomputes the days that it brought quotes for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from coinstack.operators.merge import merge_by_key
from coinstack.sources.tables import DatedTable
from coinstack.streaming.common import VersionedTable, run_to_end

LATEST_PRICE = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("current_price", DoubleType()),
        StructField("last_updated", TimestampType()),
    ]
)

DAILY_CLOSE = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("close_price", DoubleType()),
        StructField("quotes", LongType()),
        StructField("first_fetched_at", TimestampType()),
        StructField("last_fetched_at", TimestampType()),
    ]
)

# What daily closes need of a quote.
QUOTE_LOG = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("current_price", DoubleType()),
        StructField("date", DateType()),
    ]
)


def _with_id(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("id").isNotNull() & (F.col("id") != ""))


def latest_price_updates(quotes: DataFrame) -> DataFrame:
    """Per coin, the quote with the greatest (fetched_at, batch_id, pos) seen so far."""
    order = F.struct("fetched_at", "batch_id", "pos")
    latest = F.max_by(F.struct("fetched_at", "current_price", "last_updated"), order)
    return (
        _with_id(quotes)
        .groupBy(F.col("id").alias("coin_id"))
        .agg(latest.alias("q"))
        .select("coin_id", "q.fetched_at", "q.current_price", "q.last_updated")
    )


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Per coin and UTC day: closing price, distinct quotes, first and last fetch."""
    order = F.struct("fetched_at", "batch_id", "pos")
    return (
        _with_id(quotes)
        .dropDuplicates(["batch_id", "pos"])
        .groupBy(F.col("id").alias("coin_id"), F.to_date("fetched_at").alias("date"))
        .agg(
            F.max_by(F.col("current_price"), order).alias("close_price"),
            F.count(F.lit(1)).alias("quotes"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def _keyed_sink(table: VersionedTable, keys: tuple[str, ...]):
    columns = [f.name for f in table.schema.fields]

    def apply(batch: DataFrame, epoch: int) -> None:
        # Each update row carries the key's complete current value.
        merged = merge_by_key(table.read(), batch, keys, columns, [c for c in columns if c not in keys])
        table.replace(merged, epoch)

    return apply


def maintain_latest_prices(quotes_stream: DataFrame, table_path: str, checkpoint: str) -> VersionedTable:
    """Run the latest-price stream until the source is drained; returns the result table."""
    table = VersionedTable(quotes_stream.sparkSession, table_path, LATEST_PRICE)
    writer = latest_price_updates(quotes_stream).writeStream.outputMode("update").foreachBatch(
        _keyed_sink(table, ("coin_id",))
    )
    run_to_end(writer, checkpoint)
    return table


def maintain_daily_closes(quotes_stream: DataFrame, table_path: str, checkpoint: str) -> DatedTable:
    """Run the daily-close stream until the source is drained; returns the result table.

    The table is partitioned by month; each micro-batch rewrites only the months
    of its quotes.  A micro-batch that is repeated after a failure logs its quotes
    twice, which changes no result.
    """
    spark = quotes_stream.sparkSession
    log = DatedTable(spark, f"{table_path}/quotes", QUOTE_LOG, grain="day").create_if_absent()
    table = DatedTable(spark, f"{table_path}/table", DAILY_CLOSE).create_if_absent()

    def apply(batch: DataFrame, epoch: int) -> None:
        log.append(batch)
        dates = log.touched_partitions(batch)
        if not dates:
            return
        months = sorted({d.replace(day=1) for d in dates})
        kept = table.read_partitions(months).where(~F.col("date").isin(dates))
        current = kept.unionByName(daily_closes(log.read_partitions(dates)))
        table.publish_partitions(current, f"{table_path}/epochs/{epoch:010d}-{uuid.uuid4().hex[:8]}")

    quotes = _with_id(quotes_stream).withColumn("date", F.to_date("fetched_at")).select(*log.columns)
    run_to_end(quotes.writeStream.foreachBatch(apply), checkpoint)
    return table
