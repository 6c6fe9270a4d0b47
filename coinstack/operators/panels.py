"""Price histories for backtests and models.

The stored metrics count rows, treat a zero price as a price and change with every
correction.  These operators give what studies of the past need instead: one price
for each calendar day, metrics as they stood on their day, and a trading rule judged
by what followed.  Each needs one shuffle by coin; a coin has at most one row a day.
"""

from __future__ import annotations

from bisect import insort
from functools import reduce
from itertools import groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstack.operators.metrics import coin_window, gold_metrics, percent_change
from coinstack.operators.prices import is_priced

_METRICS = pa.schema(
    [
        ("coin_id", pa.string()),
        ("date", pa.date32()),
        ("price_usd", pa.float64()),
        ("return_1d_pct", pa.float64()),
        ("ma_7", pa.float64()),
        ("ma_30", pa.float64()),
    ]
)
_METRICS_DDL = "coin_id string, date date, price_usd double, return_1d_pct double, ma_7 double, ma_30 double"


def daily_price_panel(silver: DataFrame) -> DataFrame:
    """A price for every calendar day between a coin's first and last known price.

    Days without a known price carry the latest one before, ``age_days`` old.  Returns
    compare with the panel 1, 7 and 30 calendar days earlier.
    """
    following = F.lead("date").over(coin_window())
    known = silver.where(is_priced("price_usd")).select("coin_id", F.col("date").alias("known_on"), "price_usd", following.alias("next"))
    days = F.sequence("known_on", F.coalesce(F.date_sub("next", 1), "known_on"))
    panel = known.select("coin_id", F.explode(days).alias("date"), "price_usd", "known_on").select(
        "coin_id", "date", "price_usd", F.date_diff("date", "known_on").alias("age_days")
    )

    def change(days: int) -> Column:
        # The panel has no gaps, so rows back are days back.
        return percent_change(F.col("price_usd"), F.lag("price_usd", days).over(coin_window())).alias(f"return_{days}d_pct")

    return panel.select("*", change(1), change(7), change(30))


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def crossover_backtest(silver: DataFrame) -> DataFrame:
    """Growth from holding a coin only while its 7-row mean lies above its 30-row mean.

    A period runs from one priced row to the next and is held by the means of its
    first row, so no later price decides about it.  ``keep_growth`` is what keeping
    the coin throughout gave.  Fees are ignored.
    """
    above = _is_finite(F.col("ma_7")) & _is_finite(F.col("ma_30")) & (F.col("ma_7") - F.col("ma_30") > 1e-9 * F.col("ma_30"))
    periods = (
        gold_metrics(silver)
        .where(is_priced("price_usd"))
        .select(
            "coin_id",
            "date",
            "price_usd",
            F.coalesce(above, F.lit(False)).alias("held"),
            F.lead("date").over(coin_window()).alias("end_date"),
            F.lead("price_usd").over(coin_window()).alias("end_price"),
        )
        .withColumn("enters", F.col("held") & ~F.lag("held", 1, False).over(coin_window()))
        .where("end_date IS NOT NULL")
    )
    growth = F.product(F.when(F.col("held"), F.col("end_price") / F.col("price_usd")))
    return periods.groupBy("coin_id").agg(
        F.min("date").alias("first_date"),
        F.max("end_date").alias("last_date"),
        F.count(F.lit(1)).alias("periods"),
        F.count_if("held").alias("held_periods"),
        F.count_if("enters").alias("trades"),
        F.coalesce(growth, F.lit(1.0)).alias("strategy_growth"),
        (F.max_by("end_price", "end_date") / F.min_by("price_usd", "date")).alias("keep_growth"),
    )


def _mean(prices: list) -> float | None:
    known = [p for p in prices if p is not None]
    return reduce(add, known, 0.0) / len(known) if known else None


def _metrics_as_known(coin: pa.Table) -> pa.Table:
    """Replay what was learned of one coin day by day, and take each day's metrics at its end."""
    learned = sorted(zip(*(coin.column(c).to_pylist() for c in ("known_on", "date", "price_usd")), strict=True), key=itemgetter(0, 1))
    coin_id = coin.column("coin_id")[0].as_py()
    dates: list = []
    price: dict = {}
    rows = []
    for today, news in groupby(learned, key=itemgetter(0)):
        reported = False
        for _, date, value in news:
            if date not in price:
                insort(dates, date)
            price[date] = value
            reported |= date == today
        if reported:
            last = [price[d] for d in dates[-30:]]
            now, before = last[-1], last[-2] if len(last) > 1 else None
            change = (now - before) / before * 100 if now is not None and before else None
            rows.append((coin_id, today, now, change, _mean(last[-7:]), _mean(last)))
    columns = zip(*rows, strict=True) if rows else [[]] * len(_METRICS)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _METRICS, strict=True)], schema=_METRICS)


def point_in_time_metrics(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Each day's metrics as they could be computed at the end of that day (UTC).

    ``silver`` rows are known from their date on, ``updates`` from ``loaded_at`` on; of
    several, the latest by (loaded_at, batch_id, pos) counts, even with a NULL price.
    Loader batches with a NULL key are rejected whole.  A correction thus changes the
    days from its loading on and never an earlier one.  What is learned of a coin's
    day on one day is reduced to one row before a coin's rows are brought together.
    """
    rejected = updates.where("coin_id IS NULL OR date IS NULL").select("batch_id").distinct()
    loaded = updates.join(rejected, "batch_id", "left_anti")
    order = F.struct("loaded_at", "batch_id", "pos")
    known_on = F.greatest("date", F.to_date("loaded_at"))
    nothing = F.lit(None).cast(loaded.select(order.alias("o")).schema["o"].dataType)
    first = F.struct(*[nothing[c].alias(c) for c in ("loaded_at", "batch_id", "pos")])
    learned = silver.select("coin_id", "date", "price_usd", F.col("date").alias("known_on"), first.alias("order")).union(
        loaded.select("coin_id", "date", "price_usd", known_on, order)
    )
    latest = learned.groupBy("coin_id", "date", "known_on").agg(F.max_by("price_usd", "order").alias("price_usd"))
    return latest.groupBy("coin_id").applyInArrow(_metrics_as_known, _METRICS_DDL)
