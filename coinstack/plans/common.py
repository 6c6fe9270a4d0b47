"""Shared pieces of the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed run times used when the jobs replay the stored sample tables, so that a
# replay stamps the same ingested_at / updated_at every time it runs.
REPLAY_RUN_TS = "2025-02-01 00:00:00"
REPLAY_EARLIER_RUN_TS = "2025-01-15 00:00:00"

# The first date of rows the sample gold upsert recomputes.
REPLAY_UPSERT_FROM = "2024-07-01"


def stamp(run_ts: str | Column | None) -> Column:
    """A timestamp column for ``run_ts`` (text in UTC or a column); now when None."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp")
