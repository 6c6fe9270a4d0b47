"""Input tables and the stored silver and gold tables.

Silver is a Parquet folder partitioned by ``date``, so that a load rewrites the
dates its rows touch and no others (dynamic partition overwrite).  Gold is always
recomputed over long stretches of history and is partitioned by calendar month,
which keeps its files few.  Loads write from a staged copy, never from a plan that
still reads the partitions being replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from coinstack import schemas

# A day with more rows than this is written by several tasks, each into a file of its own.
ROWS_PER_FILE = 2_000_000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def date_range_filter(column: str, start=None, end=None):
    """A predicate ``start <= column <= end``; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return cond


@dataclass
class DatedTable:
    """A Parquet table partitioned by month (or day) of a date column."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "date"
    grain: str = "month"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition(self) -> str:
        return "month" if self.grain == "month" else self.date_column

    @property
    def stored_schema(self) -> StructType:
        if self.grain != "month":
            return self.schema
        return StructType(self.schema.fields + [StructField("month", DateType())])

    def _with_partition(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.columns)
        if self.grain == "month":
            df = df.withColumn("month", F.trunc(self.date_column, "month"))
        return df

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create_if_absent(self) -> "DatedTable":
        """Create the empty table (its folder) unless it is already there."""
        if not self.exists():
            fs, p = _fs_path(self.spark, self.path)
            fs.mkdirs(p)
        return self

    def load_initial(self, df: DataFrame) -> None:
        """Fill a new, empty table in one write (no staging needed: nothing is replaced)."""
        if list_names(self.spark, self.path):
            raise ValueError(f"table {self.path} is not empty")
        self._write(df, self.path, "overwrite")

    def read(self, start=None, end=None) -> DataFrame:
        """The table's rows, optionally limited to a date range (pruned to those partitions)."""
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        if start is not None or end is not None:
            df = df.where(date_range_filter(self.date_column, start, end))
            if self.grain == "month":
                # The same bounds on the month column let Spark skip folders.
                lo = None if start is None else F.trunc(F.lit(start).cast("date"), "month")
                hi = None if end is None else F.trunc(F.lit(end).cast("date"), "month")
                if lo is not None:
                    df = df.where(F.col("month") >= lo)
                if hi is not None:
                    df = df.where(F.col("month") <= hi)
        return df.select(*self.columns)

    def partition_value(self, date_col: str | None = None):
        """The partition value of a date column: its month, or the date itself."""
        c = F.col(date_col or self.date_column)
        return F.trunc(c, "month") if self.grain == "month" else c

    def touched_partitions(self, rows: DataFrame) -> list:
        """Distinct partition values of ``rows``: bounded by the partition count, not the rows."""
        return [r[0] for r in rows.select(self.partition_value().alias("p")).distinct().collect()]

    def read_partitions(self, values: list) -> DataFrame:
        """The rows of the listed partitions only (pruned at the file listing)."""
        df = self.spark.read.schema(self.stored_schema).parquet(self.path)
        return df.where(F.col(self.partition).isin(values)).select(*self.columns)

    def _grouped(self, df: DataFrame, largest: int = 0) -> DataFrame:
        """Bring each partition's rows together, so that it gets few files.

        ``largest`` is about the number of rows of the largest partition.
        """
        if self.grain == "month":
            # Adaptive execution may still split a large month over several tasks.
            return df.hint("rebalance", self.partition)
        # Many small files: a fixed number of tasks keeps them from being written one by one.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if largest <= ROWS_PER_FILE:
            return df.repartition(tasks, self.partition)
        share = F.pmod(F.xxhash64(*[c for c in self.columns if c != self.partition]), F.lit(-(-largest // ROWS_PER_FILE)))
        return df.repartition(tasks, self.partition, share)

    def _write(self, df: DataFrame, path: str, mode: str, largest: int = 0, together: bool = False) -> None:
        rows = self._with_partition(df)
        (
            (rows if together else self._grouped(rows, largest))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition)
            .parquet(path)
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` directly.

        Only for ``df`` that does not read this table: a plan that reads the
        partitions it replaces must go through :meth:`publish_partitions`.
        """
        self._write(df, self.path, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Add rows without reading or rewriting stored ones; ``df`` must not read this table."""
        self._write(df, self.path, "append")

    def empty_partitions(self, values: list) -> None:
        """Leave the listed partitions without rows (a dynamic overwrite never does that)."""
        inner = StructType([f for f in self.stored_schema.fields if f.name != self.partition])
        for value in values:
            nothing = self.spark.createDataFrame([], inner).coalesce(1)
            nothing.write.mode("overwrite").parquet(f"{self.path}/{self.partition}={value}")

    def stage(self, df: DataFrame, staging_path: str) -> None:
        """Write ``df`` to a staging folder, without the table's partitions."""
        df.select(*self.columns).write.mode("errorifexists").parquet(staging_path)

    def stage_each_partition(self, df: DataFrame, staging_path: str, largest: int = 0) -> None:
        """Write ``df`` to a staging folder that has a folder of its own for each partition."""
        rows = self._grouped(self._with_partition(df), largest).withColumn("part", F.col(self.partition))
        rows.write.mode("errorifexists").partitionBy("part").parquet(staging_path)

    def read_staged(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_path)

    def publish_partitions(self, df: DataFrame, staging_path: str, complete_for: list = ()) -> None:
        """Replace every date partition present in ``df`` with exactly ``df``'s rows for it.

        The rows are first written to ``staging_path``, which cuts their lineage; the
        table is then updated from that copy, partition by partition.  If publishing
        fails, running it again from the staged copy finishes the job.  Partitions
        listed in ``complete_for`` that have no rows left in ``df`` are emptied.
        """
        self.stage(df, staging_path)
        self.publish_staged(staging_path)
        if complete_for:
            left = set(complete_for) - set(self.touched_partitions(self.read_staged(staging_path)))
            if left:
                self.empty_partitions(self.touched_partitions(self.read_partitions(sorted(left))))

    def publish_staged(self, staging_path: str, largest: int = 0, together: bool = False) -> None:
        """Copy a staged folder into the table, replacing the partitions it holds.

        A partition whose ``largest`` number of new rows exceeds one file's is written by several tasks.
        The folder of one partition is ``together`` already: its files are copied without a shuffle.
        """
        self._write(self.read_staged(staging_path), self.path, "overwrite", largest, together)

    def restore_missing(self, staging_path: str) -> None:
        """Bring back partitions that an interrupted publish removed but did not replace."""
        present = [n.split("=", 1)[1] for n in list_names(self.spark, self.path) if "=" in n]
        lost = ~self.partition_value().cast("string").isin(present)
        self._write(self.read_staged(staging_path).where(lost), self.path, "overwrite")

    def replace_all(self, df: DataFrame, staging_path: str) -> None:
        """Replace the whole table, but only once the new contents are fully written."""
        self.stage(df, staging_path)
        (
            self._grouped(self._with_partition(self.read_staged(staging_path)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(self.partition)
            .parquet(self.path)
        )


def silver_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, schemas.SILVER, grain="day")


def gold_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, schemas.GOLD)


def create_tables(spark: SparkSession, silver_path: str, gold_path: str) -> tuple[DatedTable, DatedTable]:
    """Create empty silver and gold tables unless they exist."""
    return silver_table(spark, silver_path).create_if_absent(), gold_table(spark, gold_path).create_if_absent()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files; an absent one raises an error."""
    fs, p = _fs_path(spark, path)
    return fs.getFileStatus(p).isDirectory()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file, used to record job progress."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when the folder does not exist."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
