"""Audits of fetches: payloads against their metadata, requested against returned ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstack.functions.urls import requested_ids


def fetch_batch_audit(payloads: DataFrame, meta: DataFrame) -> DataFrame:
    """Per dt: payloads, metadata batches, repeated metadata, api/mock batches and orphans.

    Each side is reduced to one row per dt before the two are joined, so the
    final join is over dates only.
    """
    p = payloads.select("dt", "batch_id")
    m = meta.select("dt", "batch_id", "mode")
    meta_ids = m.select("batch_id").distinct()
    payload_ids = p.select("batch_id").distinct()
    payload_side = (
        p.join(meta_ids.withColumn("_has_meta", F.lit(True)), "batch_id", "left")
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count_distinct(F.when(F.col("_has_meta").isNull(), F.col("batch_id"))).alias("no_meta"),
        )
    )
    meta_side = (
        m.join(payload_ids.withColumn("_has_payload", F.lit(True)), "batch_id", "left")
        .groupBy("dt")
        .agg(
            F.count_distinct("batch_id").alias("meta_batches"),
            (F.count(F.lit(1)) - F.count_distinct("batch_id")).alias("repeated_meta"),
            F.count_distinct(F.when(F.col("mode") == "api", F.col("batch_id"))).alias("api"),
            F.count_distinct(F.when(F.col("mode") == "mock", F.col("batch_id"))).alias("mock"),
            F.count_distinct(F.when(F.col("_has_payload").isNull(), F.col("batch_id"))).alias("no_payload"),
        )
    )
    counts = ["payloads", "meta_batches", "repeated_meta", "api", "mock", "no_meta", "no_payload"]
    return payload_side.join(meta_side, "dt", "full_outer").select(
        "dt", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def requested_vs_returned_ids(payloads: DataFrame, meta: DataFrame, clean: DataFrame) -> DataFrame:
    """Ids a fetch asked for but did not get (missing) or got without asking (extra).

    Only payloads with a metadata row take part.  ``clean`` holds the cleaned
    rows (batch_id, coin_id) of accepted payloads.
    """
    with_meta = payloads.select("batch_id").distinct().join(meta.select("batch_id").distinct(), "batch_id")
    asked = F.when(F.col("mode") == "api", requested_ids(F.col("url"))).when(
        F.col("mode") == "mock", F.col("coins")
    )
    requested = (
        meta.join(with_meta, "batch_id", "left_semi")
        .select("batch_id", F.explode(asked).alias("coin_id"))
        .where(F.col("coin_id").isNotNull())
        .distinct()
        .withColumn("_req", F.lit(True))
    )
    returned = (
        clean.join(with_meta, "batch_id", "left_semi")
        .select("batch_id", "coin_id")
        .distinct()
        .withColumn("_ret", F.lit(True))
    )
    return (
        requested.join(returned, ["batch_id", "coin_id"], "full_outer")
        .where(F.col("_req").isNull() | F.col("_ret").isNull())
        .select(
            "batch_id",
            "coin_id",
            F.when(F.col("_ret").isNull(), F.lit("missing")).otherwise(F.lit("extra")).alias("side"),
        )
    )
