"""Price reports over silver and the intraday quotes: candles, checks, index, risk, freshness.

A price of 0 stands for a missing one, so only finite prices above 0 take part.
Windows by coin hold at most one row per day; windows over all dates hold one row
per date.  Quotes are reduced to one row per coin and day before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstack.operators.metrics import coin_window, percent_change
from coinstack.operators.quotes import with_quote_id

GRAINS = ("day", "week", "month")


def is_priced(value: str) -> Column:
    """Whether a value is finite and above 0 (NaN sorts above infinity)."""
    return (F.col(value) > 0) & (F.col(value) < float("inf"))


def daily_candles(quotes: DataFrame) -> DataFrame:
    """Per coin and UTC day: open, high, low, close and the number of distinct quotes."""
    columns = ("id", "fetched_at", "batch_id", "pos", "current_price")
    single = with_quote_id(quotes).where(is_priced("current_price")).select(*columns).distinct()
    order = F.struct("fetched_at", "batch_id", "pos")
    return single.groupBy(F.col("id").alias("coin_id"), F.to_date("fetched_at").alias("date")).agg(
        F.min_by("current_price", order).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", order).alias("close"),
        F.count("*").alias("quotes"),
    )


def price_candles(quotes: DataFrame) -> DataFrame:
    """Daily, weekly (from Monday) and monthly candles; the longer ones are built from the days."""
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), (F.col("date") if g == "day" else F.trunc("date", g)).alias("period_start"))
        for g in GRAINS
    ])
    return (
        daily_candles(quotes)
        .select("*", F.inline(periods))
        .groupBy("coin_id", "grain", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("quotes").alias("quotes"),
        )
    )


def contradicted_prices(silver: DataFrame, quotes: DataFrame, percent: float = 5.0) -> DataFrame:
    """Silver prices further than ``percent`` outside the range of the same day's quotes."""
    price, low, high = F.col("price_usd"), F.col("low"), F.col("high")
    deviation = F.when(price < low, (price - low) / low * 100).when(price > high, (price - high) / high * 100).otherwise(0.0)
    ranges = daily_candles(quotes).select("coin_id", "date", "low", "high", "quotes")
    return (
        silver.where(price.isNotNull() & ~F.isnan(price))
        .select("coin_id", "date", "price_usd")
        .join(ranges, ["coin_id", "date"])
        .withColumn("deviation_pct", deviation)
        .where(F.abs("deviation_pct") > percent)
    )


def _calendar(silver: DataFrame) -> DataFrame:
    """Silver's dates, each with the one before it."""
    return silver.select("date").distinct().select("date", F.lag("date").over(Window.orderBy("date")).alias("before"))


def _returns_between_dates(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Priced rows with ``change``, the percent change if the coin was priced on the date just before."""
    w = coin_window()
    priced = silver.where(is_priced("price_usd")).select(
        "coin_id",
        "date",
        "price_usd",
        F.lag("date").over(w).alias("last_date"),
        F.lag("price_usd").over(w).alias("last_price"),
        F.lag("market_cap_usd").over(w).alias("last_cap"),
    )
    change = F.when(F.col("last_date") == F.col("before"), percent_change(F.col("price_usd"), F.col("last_price")))
    return priced.join(calendar, "date").select("coin_id", "date", "price_usd", "last_cap", change.alias("change"))


def _index_of(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    cap = F.col("last_cap")
    moved = (
        changes.where(F.col("change").isNotNull() & is_priced("last_cap"))
        .groupBy("date")
        .agg(F.count("*").alias("members"), (F.sum(cap * F.col("change")) / F.sum(cap)).alias("mean"))
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean = F.when(F.col("before").isNotNull(), F.coalesce("mean", F.lit(0.0)))
    return (
        calendar.join(moved, "date", "left")
        .select("date", F.coalesce("members", F.lit(0)).cast("long").alias("members"), mean.alias("return_pct"))
        .withColumn("level", 100 * F.product(1 + F.coalesce("return_pct", F.lit(0.0)) / 100).over(so_far))
    )


def cap_weighted_index(silver: DataFrame) -> DataFrame:
    """Each date's return over all coins, weighted by earlier capitalisation, and the chained level."""
    calendar = _calendar(silver)
    return _index_of(_returns_between_dates(silver, calendar), calendar)


def coin_risk(silver: DataFrame) -> DataFrame:
    """Per coin: volatility, beta against the index, and the deepest fall from a peak."""
    calendar = _calendar(silver)
    changes = _returns_between_dates(silver, calendar)
    market = _index_of(changes, calendar).select("date", F.col("return_pct").alias("market"))
    peak = F.max("price_usd").over(coin_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = changes.join(market, "date").withColumn("fall", (F.col("price_usd") / peak - 1) * 100)
    paired = F.when(F.col("change").isNotNull(), F.col("market"))
    fallen = F.when(F.col("fall") < 0, F.struct("fall", "date"))
    measured = rows.groupBy("coin_id").agg(
        F.count("change").alias("returns"),
        F.stddev_samp("change").alias("spread"),
        F.try_divide(F.covar_samp("change", paired), F.var_samp(paired)).alias("slope"),
        F.min(fallen).alias("deepest"),
    )
    enough = F.col("returns") >= 2
    return measured.select(
        "coin_id",
        "returns",
        F.when(enough, F.col("spread")).alias("volatility_pct"),
        F.when(enough, F.col("slope")).alias("beta"),
        F.coalesce("deepest.fall", F.lit(0.0)).alias("max_drawdown_pct"),
        F.col("deepest.date").alias("trough_date"),
    )


def newest_rows(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Both tables together; where both hold a (coin_id, date), the newer table's row counts."""
    return stored.join(newer.select("coin_id", "date"), ["coin_id", "date"], "left_anti").unionByName(newer)


def freshness_per_coin(silver: DataFrame, until=None) -> DataFrame:
    """Days since each coin's last row and last changed price, counted to ``until`` or the latest date."""
    rows = silver.select("coin_id", "date", "price_usd")
    end = F.lit(until).cast("date") if until is not None else rows.agg(F.max("date")).scalar()
    rows = rows.where(F.col("date") <= end)
    last = rows.groupBy("coin_id").agg(F.max("date").alias("last_date"))
    changed = ~F.col("price_usd").eqNullSafe(F.lag("price_usd").over(coin_window()))
    changes = (
        rows.where("price_usd <> 0")
        .select("coin_id", "date", changed.alias("changed"))
        .where("changed")
        .groupBy("coin_id")
        .agg(F.max("date").alias("last_change_date"))
    )
    return last.join(changes, "coin_id", "left").select(
        "coin_id",
        "last_date",
        F.datediff(end, "last_date").cast("long").alias("days_since_row"),
        "last_change_date",
        F.datediff(end, "last_change_date").cast("long").alias("days_since_change"),
    )
