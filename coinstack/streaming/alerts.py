"""Price alerts kept right while quotes arrive in any order.

A late quote can put itself between two others and so add, change or withdraw an
alert.  Every micro-batch therefore adds its prices to a log by day and searches anew
just the spans of time in which a quote's predecessor may have changed.  What the log
holds decides the alerts, so neither the order of arrival nor a restart shows in them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from coinstack.operators.quotes import price_jumps, time_span, usable_prices
from coinstack.sources.tables import DatedTable
from coinstack.streaming.common import run_to_end

PRICES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("coin_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("current_price", DoubleType()),
        StructField("date", DateType()),
    ]
)
ALERTS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("coin_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("previous_price", DoubleType()),
        StructField("current_price", DoubleType()),
        StructField("change_pct", DoubleType()),
        StructField("date", DateType()),
    ]
)


def _dates_of_spans(spans: DataFrame, within_seconds: int, back: int) -> list:
    """Dates that the spans touch, with ``back`` spans before each: one value a day at most."""
    width = within_seconds * 1_000_000

    def day(span):
        return F.to_date(F.timestamp_micros(span * F.lit(max(width, 1))))

    days = F.sequence(day(F.col("span") - back), day(F.col("span") + 1))
    return [r[0] for r in spans.select("span").distinct().select(F.explode(days)).distinct().collect()]


def maintain_price_alerts(
    quotes_stream: DataFrame, root: str, checkpoint: str, percent: float = 5.0, within_seconds: int = 3600
) -> DatedTable:
    """Run the alerts stream until the source is drained; returns the alerts table.

    See :func:`~coinstack.operators.quotes.price_jumps` for what raises an alert.  The
    same ``root``, ``checkpoint`` and limits resume an earlier run.  A micro-batch that
    is repeated after a failure logs its prices twice, which changes no result.
    """
    spark = quotes_stream.sparkSession
    log = DatedTable(spark, f"{root}/prices", PRICES, grain="day").create_if_absent()
    alerts = DatedTable(spark, f"{root}/alerts", ALERTS).create_if_absent()
    span = time_span(within_seconds)

    def apply(batch: DataFrame, epoch: int) -> None:
        attempt = f"{root}/epochs/{epoch:010d}-{uuid.uuid4().hex[:8]}"
        new = usable_prices(batch).withColumn("date", F.to_date("fetched_at"))
        new.write.parquet(f"{attempt}/new")
        new = spark.read.parquet(f"{attempt}/new")
        log.append(new)
        # The next quote after a new one lies in the same span or the next, if it matters.
        both = F.explode(F.array(span, span + 1)).alias("span")
        new.select("coin_id", both).distinct().write.parquet(f"{attempt}/spans")
        spans = spark.read.parquet(f"{attempt}/spans")
        dates = _dates_of_spans(spans, within_seconds, back=1)
        if not dates:
            return
        found = price_jumps(log.read_partitions(dates).drop("date"), percent, within_seconds, only=spans)
        months = sorted({d.replace(day=1) for d in dates})
        kept = alerts.read_partitions(months).withColumn("span", span).join(spans, ["coin_id", "span"], "left_anti")
        current = kept.drop("span").unionByName(found.withColumn("date", F.to_date("fetched_at")))
        alerts.publish_partitions(current, f"{attempt}/alerts", months)

    run_to_end(quotes_stream.writeStream.foreachBatch(apply), checkpoint)
    return alerts
