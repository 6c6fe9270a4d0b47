"""Shared pieces of the streaming jobs: sources, keyed result tables, runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinstack.sources.tables import read_marker, write_marker


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    files_per_trigger: int = 1,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files of a folder (optionally those matching ``file_glob``) as a stream.

    Files are taken ``files_per_trigger`` at a time, oldest first; new files
    landing in the folder join the stream.  With ``bytes_per_trigger`` a
    micro-batch takes files up to that size instead, however many they are: each
    micro-batch has a fixed cost, which a backlog of many files multiplies.
    """
    reader = spark.readStream.schema(schema)
    if bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream with an exactly-once checkpoint, process everything available, stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class VersionedTable:
    """A small keyed result table rewritten whole by each micro-batch.

    Every micro-batch writes a new version folder and then moves the
    ``CURRENT`` pointer to it, so readers never see a half-written version and
    a replayed micro-batch simply writes another version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def exists(self) -> bool:
        return read_marker(self.spark, f"{self.path}/CURRENT") is not None

    def read(self) -> DataFrame:
        current = read_marker(self.spark, f"{self.path}/CURRENT")
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(current)

    def replace(self, df: DataFrame, epoch: int) -> None:
        version = f"{self.path}/v-{epoch:010d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version)
        write_marker(self.spark, f"{self.path}/CURRENT", version)
