"""Per-coin window metrics of the gold table.

All metrics share one window: a coin's rows ordered by date.  Frames count
rows, not days, so a gap in a coin's history is spanned, never filled.  Keys
are unique, so the order has no ties.  A coin's series holds at most one row
per calendar day, which bounds every window partition by the number of days
in the history no matter how many quotes a popular coin gets.

Every metric below lives on the same window specification, so Catalyst plans
one exchange on ``coin_id``, one sort and one window node for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def coin_window(key: str = "coin_id", order: str = "date"):
    """The ordered per-coin window every metric uses."""
    return Window.partitionBy(key).orderBy(order)


def previous_value(value: str = "price_usd", key: str = "coin_id", order: str = "date") -> Column:
    """The value in the coin's previous row; NULL on its first row."""
    return F.lag(value).over(coin_window(key, order))


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; NULL when either side is NULL or previous is 0.

    ``try_divide`` keeps a zero previous price from failing the job under ANSI
    mode and yields NULL instead, as the metric requires.
    """
    return F.try_divide(current - previous, previous) * F.lit(100.0)


def moving_average(rows: int, value: str = "price_usd", key: str = "coin_id", order: str = "date") -> Column:
    """Mean of the non-NULL values among this row and up to ``rows - 1`` rows before it."""
    return F.avg(value).over(coin_window(key, order).rowsBetween(-(rows - 1), Window.currentRow))


def with_previous_price(silver: DataFrame) -> DataFrame:
    """coin_id, date, price_usd and prev_price, the price of the coin's previous row."""
    return silver.select("coin_id", "date", "price_usd", previous_value().alias("prev_price"))


def with_daily_return(silver: DataFrame) -> DataFrame:
    """coin_id, date and return_1d_pct, the percent change from the previous row."""
    return silver.select(
        "coin_id", "date", percent_change(F.col("price_usd"), previous_value()).alias("return_1d_pct")
    )


def with_moving_average(silver: DataFrame, rows: int) -> DataFrame:
    """coin_id, date and ``ma_<rows>``."""
    return silver.select("coin_id", "date", moving_average(rows).alias(f"ma_{rows}"))


def gold_metrics(silver: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """The gold rows for every silver row: price, one-day return, 7- and 30-row means.

    ``run_ts`` stamps ``updated_at``; it defaults to the query's start time.
    """
    stamp = run_ts if run_ts is not None else F.current_timestamp()
    prev = previous_value()
    return silver.select(
        "coin_id",
        "date",
        "price_usd",
        percent_change(F.col("price_usd"), prev).alias("return_1d_pct"),
        moving_average(7).alias("ma_7"),
        moving_average(30).alias("ma_30"),
        stamp.cast("timestamp").alias("updated_at"),
    )
