"""Typed intraday feed quotes: duplicates, stale records, daily snapshots.

A popular coin can account for a large share of all quotes.  Every per-coin
reduction here is a ``groupBy`` with a partial aggregate (``max_by``, counts),
so each task pre-reduces its rows before the shuffle and no single task ever
receives a hot coin's raw quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstack import schemas

# Feed field -> silver column for the quote-to-silver mapping.
QUOTE_TO_SILVER = (("id", "coin_id"), ("symbol", "symbol"), ("name", "name")) + schemas.MEASURE_FIELDS


def dedupe_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct quote row (all columns, NULLs equal)."""
    return quotes.dropDuplicates()


def with_quote_id(quotes: DataFrame) -> DataFrame:
    """Quotes whose id is neither NULL nor empty."""
    return quotes.where(F.col("id").isNotNull() & (F.col("id") != ""))


def stale_quotes(quotes: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Quotes updated more than ``lag_seconds`` before they were fetched, one per (batch_id, pos)."""
    lag_micros = F.unix_micros("fetched_at") - F.unix_micros("last_updated")
    return (
        quotes.where(F.col("last_updated").isNotNull())
        .where(lag_micros > F.lit(lag_seconds * 1_000_000))
        .select(
            "batch_id",
            "pos",
            "id",
            "fetched_at",
            "last_updated",
            F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        )
        .dropDuplicates(["batch_id", "pos"])
    )


def latest_quote_per_day(quotes: DataFrame) -> DataFrame:
    """Per (id, UTC date of fetched_at), the quote with the greatest (fetched_at, batch_id, pos)."""
    q = with_quote_id(quotes).withColumn("date", F.to_date("fetched_at"))
    rest = [c for c in q.columns if c not in ("id", "date")]
    winner = F.max_by(F.struct(*rest), F.struct("fetched_at", "batch_id", "pos"))
    return q.groupBy("id", "date").agg(winner.alias("w")).select("id", "date", "w.*")


def quotes_to_silver_rows(quotes: DataFrame) -> DataFrame:
    """Daily silver-shaped rows from quotes: the day's latest quote, NULL measures as 0.0."""
    fields = [source for source, _ in QUOTE_TO_SILVER]
    daily = latest_quote_per_day(quotes.select("fetched_at", "batch_id", "pos", *fields))
    return daily.select(
        F.col("id").alias("coin_id"),
        "symbol",
        "name",
        "date",
        *[F.coalesce(F.col(src), F.lit(0.0)).alias(dst) for src, dst in schemas.MEASURE_FIELDS],
    )


def usable_prices(quotes: DataFrame) -> DataFrame:
    """The price of each quote that has an id, a time and a finite price above 0."""
    price = F.col("current_price")
    return (
        with_quote_id(quotes)
        .where(F.col("fetched_at").isNotNull() & (price > 0) & (price < float("inf")))
        .select("batch_id", "pos", F.col("id").alias("coin_id"), "fetched_at", "current_price")
    )


def time_span(within_seconds: int) -> Column:
    """Numbers the spans of ``within_seconds`` that ``fetched_at`` falls in."""
    return F.floor(F.unix_micros("fetched_at") / F.lit(max(within_seconds * 1_000_000, 1))).cast("long")


def price_jumps(
    prices: DataFrame, percent: float = 5.0, within_seconds: int = 3600, only: DataFrame | None = None
) -> DataFrame:
    """Quotes whose price differs by ``percent`` or more from the coin's previous quote, if that is recent.

    ``prices`` comes from :func:`usable_prices`; repeated rows count once.  The previous
    quote lies at most one span of ``within_seconds`` back, so each span of a coin is
    searched by itself, with the span before it for context: a coin quoted all day long
    is spread over many tasks.  ``only`` limits the search to its (coin_id, span) rows.
    """
    span = time_span(within_seconds)
    seen_from = F.explode(F.array(F.struct(span.alias("span"), F.lit(True).alias("own")), F.struct((span + 1).alias("span"), F.lit(False).alias("own"))))
    spread = prices.withColumn("s", seen_from).select("*", "s.span", "s.own").drop("s")
    if only is not None:
        spread = spread.join(only, ["coin_id", "span"], "left_semi")
    order = Window.partitionBy("coin_id", "span").orderBy("fetched_at", "batch_id", "pos")
    before = F.lag(F.struct("batch_id", "pos", "fetched_at", "current_price")).over(order)
    now, previous = F.col("current_price"), F.col("before.current_price")
    repeated = (F.col("before.batch_id") == F.col("batch_id")) & (F.col("before.pos") == F.col("pos"))
    waited = F.unix_micros("fetched_at") - F.unix_micros("before.fetched_at")
    return (
        spread.withColumn("before", before)
        .where(F.col("own") & F.col("before").isNotNull() & ~repeated)
        .where((waited <= within_seconds * 1_000_000) & (F.abs(now - previous) * 100 >= percent * previous))
        .select(
            "batch_id",
            "pos",
            "coin_id",
            "fetched_at",
            previous.alias("previous_price"),
            "current_price",
            ((now - previous) / previous * 100).alias("change_pct"),
        )
    )


def coin_profiles(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per coin that was quoted or is listed: its last known names, supply and record price.

    Every field keeps its latest value that isn't NULL; the record price and its date
    come from one quote.  Names that no quote gives are taken from ``universe``.
    """
    order = F.struct("fetched_at", "batch_id", "pos")

    def last_known(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), order)).alias(name)

    record = F.when(F.col("ath").isNotNull() & F.col("ath_date").isNotNull(), order)
    quoted = (
        quotes.where("id <> ''")
        .groupBy(F.col("id").alias("coin_id"))
        .agg(
            *map(last_known, ("symbol", "name", "image", "circulating_supply", "max_supply")),
            F.max_by(F.struct("ath", "ath_date"), record).alias("record"),
            F.min("fetched_at").alias("first_quoted_at"),
            F.max("fetched_at").alias("last_quoted_at"),
        )
    )
    listed = universe.where("coin_id <> ''").select(
        "coin_id", F.col("symbol").alias("listed_symbol"), F.col("name").alias("listed_name"), "tracked"
    )
    return quoted.join(listed, "coin_id", "full_outer").select(
        "coin_id",
        F.coalesce("symbol", "listed_symbol").alias("symbol"),
        F.coalesce("name", "listed_name").alias("name"),
        "image",
        "circulating_supply",
        "max_supply",
        F.col("record.ath").alias("ath"),
        F.col("record.ath_date").alias("ath_date"),
        "first_quoted_at",
        "last_quoted_at",
        F.coalesce("tracked", F.lit(False)).alias("tracked"),
    )
