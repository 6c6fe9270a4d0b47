"""Silver and gold as named tables, so that SQL can query them and insert into them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from coinstack import schemas

SILVER_DEFAULTS = {"source": f"'{schemas.DEFAULT_SOURCE}'", "ingested_at": "current_timestamp()"}
GOLD_DEFAULTS = {"updated_at": "current_timestamp()"}


def quoted(name: str) -> str:
    """A table name, with or without its database, as SQL reads it whatever its letters."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _create(spark: SparkSession, name: str, schema: StructType, defaults: dict[str, str], location: str | None) -> None:
    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
        for f in schema.fields
    )
    place = "LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}) USING parquet {place}")


def create_named_tables(
    spark: SparkSession, silver: str = "silver", gold: str = "gold", location: str | None = None
) -> None:
    """Create empty silver and gold tables under these names, unless they exist.

    An insert that leaves out ``source``, ``ingested_at`` or ``updated_at`` gets the
    loader's source and the time of the insert; NULLs given for them stay NULL.  Files go
    to the folders ``silver`` and ``gold`` in ``location``, by default to the session's
    warehouse.  Tables that exist keep their rows, columns and defaults.
    """
    _create(spark, silver, schemas.SILVER, SILVER_DEFAULTS, location and f"{location}/silver")
    _create(spark, gold, schemas.GOLD, GOLD_DEFAULTS, location and f"{location}/gold")
