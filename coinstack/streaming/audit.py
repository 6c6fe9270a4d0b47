"""Stream of fetch metadata: fetches per snapshot date and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from coinstack.operators.merge import merge_by_key
from coinstack.streaming.common import VersionedTable, run_to_end

FETCH_COUNTS = StructType(
    [
        StructField("dt", DateType()),
        StructField("mode", StringType()),
        StructField("batches", LongType()),
        StructField("last_request", TimestampType()),
    ]
)


def fetch_count_updates(meta: DataFrame) -> DataFrame:
    """Per (dt, mode): distinct batch ids (metadata written twice counts once) and the latest request."""
    return (
        meta.dropDuplicates(["dt", "mode", "batch_id"])
        .groupBy("dt", "mode")
        .agg(F.count(F.lit(1)).alias("batches"), F.max("requested_at_utc").alias("last_request"))
    )


def maintain_fetch_counts(meta_stream: DataFrame, table_path: str, checkpoint: str) -> VersionedTable:
    table = VersionedTable(meta_stream.sparkSession, table_path, FETCH_COUNTS)
    columns = [f.name for f in FETCH_COUNTS.fields]

    def apply(batch: DataFrame, epoch: int) -> None:
        table.replace(merge_by_key(table.read(), batch, ("dt", "mode"), columns, ["batches", "last_request"]), epoch)

    run_to_end(fetch_count_updates(meta_stream).writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return table
