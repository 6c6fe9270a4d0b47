"""The bronze layer: raw payloads and fetch metadata, partitioned by snapshot date.

Bodies are stored exactly as fetched (never re-parsed or re-serialised), so
later cleaning rules can always be re-run against the original text.  A
landing replaces each snapshot date it brings whole and leaves other dates
alone (dynamic partition overwrite on ``dt``); :func:`add_answers` instead keeps the
stored responses of requests that a fetch has no answer for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinstack import schemas
from coinstack.functions.urls import redact_access_key
from coinstack.sources.tables import date_range_filter, path_exists


def _land(rows: DataFrame, path: str, columns: tuple[str, ...]) -> None:
    (
        rows.select(*columns)
        .hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def land_payloads(payloads: DataFrame, path: str) -> None:
    """Land payload rows (dt, batch_id, fetched_at, body) under ``path``, replacing their dates."""
    _land(payloads, path, schemas.BRONZE_COLUMNS)


def redact_metadata(meta: DataFrame) -> DataFrame:
    """Metadata rows with the access key in request URLs replaced by REDACTED."""
    return meta.withColumn("url", redact_access_key(F.col("url"))).select(*schemas.FETCH_META_COLUMNS)


def land_metadata(meta: DataFrame, path: str) -> None:
    """Land fetch metadata beside the payloads, access keys redacted, replacing their dates."""
    _land(redact_metadata(meta), path, schemas.FETCH_META_COLUMNS)


def _add(rows: DataFrame, path: str, schema: StructType, work_dir: str, replaces: Column) -> None:
    """Store rows by (dt, batch_id) beside those already there.

    Rows for which ``replaces`` holds take the place of a stored one, others only fill
    gaps.  The touched dates are written to ``work_dir`` before they are replaced.
    """
    spark = rows.sparkSession
    columns = schema.fieldNames()
    key = ["dt", "batch_id"]
    new = rows.select(*columns, replaces.alias("replaces"))
    if path_exists(spark, path):
        dates = [r[0] for r in new.select("dt").distinct().collect()]
        stored = spark.read.schema(schema).parquet(path).where(F.col("dt").isin(dates)).select(*columns)
        kept = stored.join(new.where("replaces").select(*key), key, "left_anti")
        new = new.join(kept.select(*key), key, "left_anti").select(*columns).unionByName(kept)
    new.select(*columns).write.parquet(work_dir)
    _land(spark.read.schema(schema).parquet(work_dir), path, tuple(columns))


def add_answers(fetched: DataFrame, root: str, work_dir: str) -> None:
    """Store what a fetch brought, without losing what earlier ones did.

    ``fetched`` holds one row for each request, see ``fetch_snapshots``.  An answer
    replaces the one stored for the same (dt, batch_id); a request without an answer
    changes neither the stored answer nor its metadata, and is only noted in the
    metadata where nothing is stored.  Payloads go to ``root/payloads``, metadata,
    access keys redacted, to ``root/meta``.
    """
    answered = F.col("body").isNotNull()
    payloads = fetched.where(answered).withColumn("fetched_at", F.col("requested_at_utc"))
    _add(payloads, f"{root}/payloads", schemas.BRONZE, f"{work_dir}/payloads", F.lit(True))
    meta = fetched.withColumns({"loaded_from": F.lit(None).cast("string"), "url": redact_access_key(F.col("url"))})
    _add(meta, f"{root}/meta", schemas.FETCH_META, f"{work_dir}/meta", answered)


def scan_bronze(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Payload rows of a dt range; the range prunes the dt folders that are listed and read."""
    df = spark.read.schema(schemas.BRONZE).parquet(path)
    if start is not None or end is not None:
        df = df.where(date_range_filter("dt", start, end))
    return df.select(*schemas.BRONZE_COLUMNS)


def scan_metadata(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    df = spark.read.schema(schemas.FETCH_META).parquet(path)
    if start is not None or end is not None:
        df = df.where(date_range_filter("dt", start, end))
    return df.select(*schemas.FETCH_META_COLUMNS)


META_JSON_SCHEMA = "mode string, requested_at_utc string"


def read_dated_json_folders(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Read the per-date JSON layout ``root/dt=YYYY-MM-DD/{market,meta}.json``.

    One row per date folder in range holding ``market.json``: dt (from the
    folder name), body (the file text exactly), and mode and requested_at_utc
    from ``meta.json`` (NULL when it is absent).  Other files are ignored.
    Both files are read with the whole-file text reader, so a body is never
    split into lines, and ``dt`` is discovered from the folder names.
    """
    market = (
        spark.read.option("pathGlobFilter", "market.json")
        .option("basePath", root)
        .text(root, wholetext=True)
        .select(F.to_date(F.col("dt").cast("string")).alias("dt"), F.col("value").alias("body"))
    )
    meta = (
        spark.read.option("pathGlobFilter", "meta.json")
        .option("basePath", root)
        .text(root, wholetext=True)
        .select(
            F.to_date(F.col("dt").cast("string")).alias("dt"),
            F.from_json("value", META_JSON_SCHEMA).alias("m"),
        )
        .select("dt", F.col("m.mode").alias("mode"), F.to_timestamp("m.requested_at_utc").alias("requested_at_utc"))
    )
    if start is not None or end is not None:
        market = market.where(date_range_filter("dt", start, end))
        meta = meta.where(date_range_filter("dt", start, end))
    return market.join(meta, "dt", "left").select("dt", "body", "mode", "requested_at_utc")


def replay_saved_payloads(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Serve saved response files in place of the live feed: one payload row per file.

    ``paths`` is a folder or a list of files.  Each row holds loaded_from (the
    file path), mode ``mock``, body (the file text exactly) and
    requested_at_utc (the read time).  No shape check happens here.  A missing
    file or folder fails the job, as Spark's reader does.
    """
    files = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(files, wholetext=True).select(
        F.input_file_name().alias("loaded_from"),
        F.lit("mock").alias("mode"),
        F.col("value").alias("body"),
        F.current_timestamp().alias("requested_at_utc"),
    )
