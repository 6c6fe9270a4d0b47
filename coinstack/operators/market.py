"""Reports over the silver table: rankings, totals, shares, gaps, trends.

Windows are keyed either by coin (a coin has at most one row per day, so a
partition is bounded by the length of the history) or by date (a date has at
most one row per coin).  Aggregations are plain ``groupBy``s, which Spark
combines map-side before shuffling, so a coin that dominates the feed does not
concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstack.operators.metrics import coin_window, gold_metrics, percent_change, previous_value


def scan_silver_range(silver: DataFrame, start=None, end=None) -> DataFrame:
    """coin_id, date and price_usd of rows with start <= date <= end (either bound open)."""
    df = silver
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df.select("coin_id", "date", "price_usd")


def tracked_ids(universe: DataFrame) -> DataFrame:
    """Distinct coin ids a deployment tracks (a NULL ``tracked`` counts as false)."""
    return universe.where(F.col("tracked")).select("coin_id").distinct()


def filter_id_universe(silver: DataFrame, universe: DataFrame) -> DataFrame:
    """Silver rows whose coin_id is tracked, compared exactly.

    A semi join: Spark broadcasts the id list only when its measured size is
    under the broadcast threshold, and shuffles both sides otherwise.
    """
    return silver.join(tracked_ids(universe), "coin_id", "left_semi")


def top_by_market_cap(silver: DataFrame, n: int = 10) -> DataFrame:
    """Per date, the ``n`` largest non-NULL market caps: date, rank, coin_id, market_cap_usd."""
    w = Window.partitionBy("date").orderBy(F.col("market_cap_usd").desc(), F.col("coin_id").asc())
    return (
        silver.where(F.col("market_cap_usd").isNotNull())
        .select("date", "coin_id", "market_cap_usd", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("date", "rank", "coin_id", "market_cap_usd")
    )


def with_returns(silver: DataFrame) -> DataFrame:
    """Silver rows with return_1d_pct (percent change from the coin's previous row)."""
    return silver.withColumn("return_1d_pct", percent_change(F.col("price_usd"), previous_value()))


def top_movers_per_day(silver: DataFrame, n: int = 5) -> DataFrame:
    """Per date, the ``n`` largest gains and losses: date, direction, rank, coin_id, return_1d_pct."""
    returns = with_returns(silver).where(F.col("return_1d_pct").isNotNull()).select(
        "date", "coin_id", "return_1d_pct"
    )

    def side(direction: str, order: Column) -> DataFrame:
        # Ranked on its own, each side is cut to n rows a date before the shuffle.
        rank = F.row_number().over(Window.partitionBy("date").orderBy(order, F.col("coin_id")))
        ranked = returns.withColumn("rank", rank).where(F.col("rank") <= n)
        return ranked.select("date", F.lit(direction).alias("direction"), "rank", "coin_id", "return_1d_pct")

    change = F.col("return_1d_pct")
    return side("gainer", change.desc()).union(side("loser", change.asc()))


def latest_snapshot_per_coin(silver: DataFrame) -> DataFrame:
    """Each coin's row with the greatest date, all columns unchanged.

    ``max_by`` is a partial aggregate: each task keeps one candidate per coin
    before the shuffle, so a coin with many rows costs no more than any other.
    """
    cols = [c for c in silver.columns if c != "coin_id"]
    return (
        silver.groupBy("coin_id")
        .agg(F.max_by(F.struct(*cols), F.col("date")).alias("latest"))
        .select("coin_id", *[F.col("latest")[c].alias(c) for c in cols])
        .select(*silver.columns)
    )


def coin_return_summary(silver: DataFrame) -> DataFrame:
    """Per coin: rows, first and last date, count, mean, min and max of one-day returns."""
    r = F.col("return_1d_pct")
    return with_returns(silver).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(r).alias("returns"),
        F.avg(r).alias("mean_return"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
    )


def market_totals_per_day(silver: DataFrame) -> DataFrame:
    """Per date: coins, total cap and volume (0.0 when all NULL), zero and NULL prices."""
    return silver.groupBy("date").agg(
        F.count(F.lit(1)).alias("coins"),
        F.coalesce(F.sum("market_cap_usd"), F.lit(0.0)).alias("total_market_cap_usd"),
        F.coalesce(F.sum("volume_24h_usd"), F.lit(0.0)).alias("total_volume_24h_usd"),
        F.count_if(F.col("price_usd") == 0.0).alias("zero_price"),
        F.count_if(F.col("price_usd").isNull()).alias("null_price"),
    )


def market_cap_dominance(silver: DataFrame) -> DataFrame:
    """Each row's share of its date's total market cap, in percent."""
    total = F.sum("market_cap_usd").over(Window.partitionBy("date"))
    return silver.select(
        "coin_id",
        "date",
        "market_cap_usd",
        (F.try_divide(F.col("market_cap_usd"), total) * F.lit(100.0)).alias("share_pct"),
    )


def price_gap_report(silver: DataFrame) -> DataFrame:
    """Per coin: first and last date, rows, missing calendar days and the longest run of them."""
    gap = F.date_diff(F.col("date"), F.lag("date").over(coin_window())) - 1
    return (
        silver.select("coin_id", "date", gap.alias("gap"))
        .groupBy("coin_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"),
        )
        .select(
            "coin_id",
            "first_date",
            "last_date",
            "rows",
            (F.date_diff("last_date", "first_date") + 1 - F.col("rows")).cast("long").alias("missing_days"),
            "longest_gap",
        )
    )


def symbol_name_changes(silver: DataFrame) -> DataFrame:
    """Rows whose symbol or name differs from the coin's previous row (NULL-aware, exact)."""
    w = coin_window()
    staged = silver.select(
        "coin_id",
        "date",
        F.row_number().over(w).alias("row_no"),
        "symbol",
        F.lag("symbol").over(w).alias("prev_symbol"),
        "name",
        F.lag("name").over(w).alias("prev_name"),
    ).where(F.col("row_no") > 1)
    changes = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"prev_{f}").alias("old_value"),
                F.col(f).alias("new_value"),
                (~F.col(f).eqNullSafe(F.col(f"prev_{f}"))).alias("changed"),
            )
            for f in ("symbol", "name")
        ]
    )
    return (
        staged.select("coin_id", "date", F.inline(changes))
        .where(F.col("changed"))
        .select("coin_id", "date", "field", "old_value", "new_value")
    )


def universe_coverage_per_day(silver: DataFrame, universe: DataFrame) -> DataFrame:
    """For every calendar date of silver's span: tracked, present and missing coin counts."""
    ids = tracked_ids(universe)
    # The tracked count is a scalar subquery: one number, computed once.
    tracked_count = ids.agg(F.count(F.lit(1))).scalar()
    span = silver.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    present = (
        silver.join(ids, "coin_id", "left_semi")
        .groupBy("date")
        .agg(F.count_distinct("coin_id").alias("present"))
    )
    return (
        dates.join(present, "date", "left")
        .select("date", tracked_count.alias("tracked"), F.coalesce(F.col("present"), F.lit(0)).alias("present"))
        .select("date", "tracked", "present", (F.col("tracked") - F.col("present")).alias("missing"))
    )


def moving_average_crossovers(silver: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Days on which a coin's 7-row mean crosses its 30-row mean: coin_id, date, direction, ma_7, ma_30."""
    g = gold_metrics(silver).select("coin_id", "date", "ma_7", "ma_30")
    raw = F.col("ma_7") - F.col("ma_30")
    d = F.when(F.abs(raw) <= F.lit(tolerance) * F.abs(F.col("ma_30")), F.lit(0.0)).otherwise(raw)
    staged = g.withColumn("d", d).withColumn("prev_d", F.lag("d").over(coin_window()))
    direction = (
        F.when((F.col("prev_d") <= 0) & (F.col("d") > 0), F.lit("up"))
        .when((F.col("prev_d") >= 0) & (F.col("d") < 0), F.lit("down"))
    )
    return (
        staged.where(F.col("d").isNotNull() & F.col("prev_d").isNotNull())
        .select("coin_id", "date", direction.alias("direction"), "ma_7", "ma_30")
        .where(F.col("direction").isNotNull())
    )


def price_trend_fit(silver: DataFrame) -> DataFrame:
    """Per coin, the least-squares slope of ln(price) on day number, growth per day and r2."""
    pts = silver.where(F.col("price_usd") > 0).where(~F.isnan("price_usd")).select(
        "coin_id",
        F.unix_date("date").cast("double").alias("x"),
        F.ln("price_usd").alias("y"),
    )
    fit = pts.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope_per_day"),
        F.regr_r2("y", "x").alias("r2_raw"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
    )
    return fit.where((F.col("points") >= 2) & (F.col("var_x") > 0)).select(
        "coin_id",
        "points",
        "slope_per_day",
        ((F.exp("slope_per_day") - 1) * 100).alias("growth_pct_per_day"),
        F.when(F.col("var_y") > 0, F.col("r2_raw")).alias("r2"),
    )


