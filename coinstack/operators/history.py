"""Versions of keyed rows, with the time each one was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_versions(rows: DataFrame, keys: tuple[str, ...], values: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Turn the states that each key went through into versions.

    Rows of a key are taken by ``order``, whose first column is a time.  Runs of equal
    ``values`` (NULL equals NULL, NaN equals NaN) are one version, valid from the time
    of its first row until the next version's; the last one has no end.  Returns the
    keys, ``version`` (from 1), the values, ``valid_from`` and ``valid_to``.  A value
    that comes back later opens a new version.
    """
    by_time = Window.partitionBy(*keys).orderBy(*order)
    state = F.struct(*values)
    opening = rows.withColumn("opens", ~state.eqNullSafe(F.lag(state).over(by_time))).where("opens")
    # The same window again, over fewer rows: no further shuffle or sort.
    return opening.select(
        *keys,
        F.row_number().over(by_time).alias("version"),
        *values,
        F.col(order[0]).alias("valid_from"),
        F.lead(order[0]).over(by_time).alias("valid_to"),
    )


def valid_at(versions: DataFrame, moment) -> DataFrame:
    """The versions in force at a moment, one for each key that existed by then.

    Versions that were replaced in the very moment they began are never in force.
    """
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
