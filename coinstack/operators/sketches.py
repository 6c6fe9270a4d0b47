"""Approximate answers with stated error bounds.

* distinct coins per day: HyperLogLog sketches;
* return quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: mergeable frequent-item sketches (``approx_top_k``).  No exact
  per-coin count is ever built.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstack.operators.market import with_returns
from coinstack.operators.quotes import with_quote_id


def approx_distinct_coins_per_day(quotes: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per UTC day of fetched_at: est_coins, the estimated number of distinct ids.

    With 2**14 registers the relative standard deviation is below 1%, which puts a
    5% error more than five standard deviations out.
    """
    return (
        with_quote_id(quotes)
        .groupBy(F.to_date("fetched_at").alias("date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", log2_registers)).cast("double").alias("est_coins"))
    )


def approx_return_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per coin with returns: their count, and approximate median and 95th percentile.

    ``percentile_approx`` returns an observed value whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    r = F.col("return_1d_pct")
    q = F.percentile_approx(r, [0.5, 0.95], accuracy)
    return (
        with_returns(silver)
        .where(r.isNotNull())
        .groupBy("coin_id")
        .agg(F.count(r).alias("returns"), q.alias("q"))
        .select("coin_id", "returns", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_quote_heavy_hitters(quotes: DataFrame, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Ids holding at least ``support`` of all quote rows, with estimated counts.

    The sketch overestimates an id by at most ``3.5 / tracked`` of the rows, so with
    enough tracked ids every id with ``support`` of the rows is reported and none
    with less than ``support - 2 * error``.  No more ids than ``k`` can hold that share.
    """
    share = support - error
    k, tracked = math.ceil(2 / share), math.ceil(max(3.5 / error, 2 / share))
    summary = quotes.select(F.when(F.col("id") != "", F.col("id")).alias("id")).agg(
        F.count("*").alias("total"), F.expr(f"approx_top_k(id, {k}, {tracked})").alias("top")
    )
    return (
        summary.select("total", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= share * F.col("total")))
        .select(F.col("item").alias("coin_id"), F.col("count").cast("double").alias("est_quotes"))
    )
