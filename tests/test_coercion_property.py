"""Measure coercion and id truthiness against a plain-Python statement of the rules."""

from __future__ import annotations

import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinstack.operators import payloads as P

UNCONVERTIBLE = object()
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)")


def falsy(v, missing=False) -> bool:
    if missing or v is None or v is False:
        return True
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return v == 0
    return v in ("", [], {})


def coerce(v, missing=False):
    if falsy(v, missing):
        return 0.0
    if v is True:
        return 1.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip(" \t\n\r")
        if DECIMAL.fullmatch(t) or SPECIAL.fullmatch(t.lower()):
            return float(t)
    return UNCONVERTIBLE


numeric_text = st.builds(
    lambda sign, body, pad: pad + sign + body + pad,
    st.sampled_from(["", "+", "-"]),
    st.one_of(
        st.from_regex(r"[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
        st.from_regex(r"\.[0-9]{1,4}", fullmatch=True),
        st.sampled_from(["nan", "NaN", "inf", "INF", "Infinity", "infinity"]),
    ),
    st.sampled_from(["", " ", "  ", "\t", "\n"]),
)
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**15), max_value=10**15),
    st.floats(allow_nan=False, allow_infinity=False, width=64).filter(lambda x: abs(x) < 1e300),
    numeric_text,
    st.text(alphabet="abc019.+-eE xyz", max_size=6),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.sampled_from("ab"), scalars, max_size=2))
missing = st.just("__missing__")


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.one_of(values, missing), st.one_of(values, missing)), min_size=50, max_size=120))
def test_coercion_and_ids_match_the_rules(spark, pairs):
    records = []
    for price, ident in pairs:
        rec = {}
        if ident != "__missing__":
            rec["id"] = ident
        if price != "__missing__":
            rec["current_price"] = price
        records.append(rec)
    # One made-up payload holding every generated record.
    df = spark.createDataFrame([(1, "2024-01-01", json.dumps(records))], "batch_id long, dt string, body string")
    df = df.select("batch_id", F.to_date("dt").alias("dt"), "body")
    kept = {r.pos: r.coin_id for r in P.filter_valid_id(df).collect()}
    coerced = {r.pos: (r.price_usd, r.convertible) for r in P.coerce_measures(df).collect()}
    for pos, (price, ident) in enumerate(pairs):
        is_kept = not falsy(None if ident == "__missing__" else ident, ident == "__missing__")
        assert (pos in kept) == is_kept, (ident, kept.get(pos))
        if not is_kept:
            continue
        if isinstance(ident, str):
            assert kept[pos] == ident
        want = coerce(None if price == "__missing__" else price, price == "__missing__")
        got, ok = coerced[pos]
        if want is UNCONVERTIBLE:
            assert not ok and got is None, (price, got)
        else:
            assert ok, price
            assert (math.isnan(want) and math.isnan(got)) or got == want or math.isclose(got, want, rel_tol=1e-15), (
                price, got, want)
