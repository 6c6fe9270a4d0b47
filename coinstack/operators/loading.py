"""Checks and shaping of rows submitted to the silver loader.

The silver key ``(coin_id, date)`` may hold neither NULLs nor repeats.  These
operators report offending batches and keys, reduce repeats to the latest
submission, and bind loose rows to the silver columns.  Each is one
aggregation on its key, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstack import schemas


class LoadCheckError(RuntimeError):
    """A batch of rows fails a load check; nothing has been written."""


def check_keys_not_null(rows: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Batches holding a row with a NULL key: batch_id, rows, null_coin_id, null_date."""
    return (
        rows.groupBy(batch)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("coin_id").isNull()).alias("null_coin_id"),
            F.count_if(F.col("date").isNull()).alias("null_date"),
        )
        .where((F.col("null_coin_id") > 0) | (F.col("null_date") > 0))
    )


def check_keys_unique(rows: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Keys submitted more than once: coin_id, date, rows, batches, same_batch.

    ``(batch_id, pos)`` identifies a row, so a key with more rows than distinct
    batches necessarily repeats inside some batch.
    """
    return (
        rows.where(F.col("coin_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("coin_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(batch).alias("batches"))
        .where(F.col("rows") > 1)
        .select("coin_id", "date", "rows", "batches", (F.col("rows") > F.col("batches")).alias("same_batch"))
    )


def latest_per_key(rows: DataFrame, order: list[str], keys: tuple[str, ...] = schemas.KEY) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple, all columns unchanged.

    ``max_by`` over a struct is a partial aggregate, so a hot key is reduced
    inside each task before the shuffle instead of being gathered whole.
    """
    rest = [c for c in rows.columns if c not in keys]
    winner = F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order]))
    return (
        rows.groupBy(*keys)
        .agg(winner.alias("w"))
        .select(*keys, *[F.col("w")[c].alias(c) for c in rest])
        .select(*rows.columns)
    )


def dedupe_keys_last_wins(rows: DataFrame) -> DataFrame:
    """One submitted row per (coin_id, date): the greatest (loaded_at, batch_id, pos)."""
    valid = rows.where(F.col("coin_id").isNotNull() & F.col("date").isNotNull())
    return latest_per_key(valid, ["loaded_at", "batch_id", "pos"])


def apply_load_defaults(rows: DataFrame, source: str = schemas.DEFAULT_SOURCE) -> DataFrame:
    """Bind rows to the silver columns.

    An absent measure column becomes 0.0 in every row (an explicit NULL stays
    NULL); an absent symbol or name is NULL; ``source`` is the loader's
    constant.  A missing coin_id or date column is an error.
    """
    missing_keys = [k for k in schemas.KEY if k not in rows.columns]
    if missing_keys:
        raise LoadCheckError(f"loader rows lack key column(s): {', '.join(missing_keys)}")

    def present_or(name: str, default: Column) -> Column:
        return F.col(name) if name in rows.columns else default

    return rows.select(
        "coin_id",
        present_or("symbol", F.lit(None).cast("string")).alias("symbol"),
        present_or("name", F.lit(None).cast("string")).alias("name"),
        "date",
        *[present_or(m, F.lit(0.0)).cast("double").alias(m) for m in schemas.MEASURES],
        F.lit(source).alias("source"),
    )


def count_loaded_rows(clean: DataFrame) -> DataFrame:
    """Per date: rows submitted (every cleaned row), distinct batches and distinct coins."""
    return clean.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows_submitted"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("coin_id").alias("coins"),
    )
