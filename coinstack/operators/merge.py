"""Keyed merge (upsert) of incoming rows into stored rows.

Matched keys take the listed columns from the incoming row, NULLs included
(``coalesce`` would wrongly keep stale values); incoming-only keys are
inserted; stored-only keys pass through untouched.  Nothing is deleted.  The
merge is one full outer equi-join on the key, and both sides hold at most one
row per key, so no key can blow up or skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    keys: tuple[str, ...],
    columns: list[str],
    replaced: list[str],
    on_insert: dict[str, Column] | None = None,
    on_match: dict[str, Column] | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``; both must hold unique keys.

    ``columns`` is the output column order.  For a matched key, columns in
    ``replaced`` come from the incoming row and columns in ``on_match`` take
    the given expression; other columns keep the stored value.  For a new key,
    ``on_insert`` supplies columns the incoming rows lack.  Expressions in
    ``on_match`` and ``on_insert`` may refer to ``s.<col>`` and ``i.<col>``.
    """
    on_insert = on_insert or {}
    on_match = on_match or {}
    s = stored.select(*columns).withColumn("_in_s", F.lit(True)).alias("s")
    inc_cols = [c for c in incoming.columns if c in columns]
    i = incoming.select(*inc_cols).withColumn("_in_i", F.lit(True)).alias("i")
    joined = s.join(i, [F.col(f"s.{k}") == F.col(f"i.{k}") for k in keys], "full_outer")
    in_s, in_i = F.col("s._in_s").isNotNull(), F.col("i._in_i").isNotNull()

    out = []
    for c in columns:
        if c in keys:
            expr = F.coalesce(F.col(f"s.{c}"), F.col(f"i.{c}"))
        else:
            stored_value = F.col(f"s.{c}")
            if c in on_match:
                matched = on_match[c]
            elif c in replaced:
                matched = F.col(f"i.{c}")
            else:
                matched = stored_value
            if c in on_insert:
                inserted = on_insert[c]
            elif c in inc_cols:
                inserted = F.col(f"i.{c}")
            else:
                inserted = F.lit(None)
            expr = F.when(in_s & in_i, matched).when(in_i, inserted).otherwise(stored_value)
        out.append(expr.alias(c))
    return joined.select(*out)
