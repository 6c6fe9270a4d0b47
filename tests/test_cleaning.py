"""Payload shape checks, element filtering and measure coercion on hand-built payloads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from coinstack.operators import payloads as P


def _payloads(spark, bodies):
    rows = [(i, f"2024-01-{i % 28 + 1:02d}", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "batch_id long, dt string, body string").select(
        "batch_id", F.to_date("dt").alias("dt"), F.to_timestamp("dt").alias("fetched_at"), "body"
    )


# A made-up payload with every kind of bad element the feed has been seen to send.
DIRTY = json.dumps(
    [
        {"id": "alpha", "symbol": "alp", "name": "Alpha", "current_price": 10.5, "market_cap": 5000000000000,
         "total_volume": 700, "price_change_percentage_24h": -1.25, "roi": {"times": 2}},
        {"id": "beta", "current_price": None},
        {"id": "0", "symbol": "z", "current_price": "2.5", "market_cap": ""},
        {"id": "", "current_price": "junk"}, {"id": None}, {"id": 0}, {"id": False}, {"symbol": "x"},
        7, None, "text", [1],
    ]
)


def test_dirty_payload_keeps_three_rows(spark):
    out = P.clean_payload_records(_payloads(spark, [DIRTY])).orderBy("pos").collect()
    got = [(r.coin_id, r.symbol, r.name, r.price_usd, r.market_cap_usd, r.volume_24h_usd, r.price_change_24h_pct)
           for r in out]
    assert got == [
        ("alpha", "alp", "Alpha", 10.5, 5e12, 700.0, -1.25),
        ("beta", None, None, 0.0, 0.0, 0.0, 0.0),
        ("0", "z", None, 2.5, 0.0, 0.0, 0.0),
    ]
    assert [r.pos for r in out] == [0, 1, 2]


def test_rejects_name_each_dropped_element(spark):
    out = {r.pos: r.reason for r in P.payload_record_rejects(_payloads(spark, [DIRTY])).collect()}
    assert out == {3: "bad_id", 4: "bad_id", 5: "bad_id", 6: "bad_id", 7: "bad_id",
                   8: "not_object", 9: "not_object", 10: "not_object", 11: "not_object"}


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("null", 0.0), ("0", 0.0), ("0.0", 0.0), ("-0.0", 0.0), ("false", 0.0), ('""', 0.0), ("[]", 0.0),
        ("{}", 0.0), ("true", 1.0), ('"2.5"', 2.5), ('" 2.5 "', 2.5), ("1e-7", 1e-7), ('"1e-7"', 1e-7),
        ('"-Inf"', float("-inf")), ('"infinity"', float("inf")), ("12345678901234567890", 1.2345678901234567e19),
    ],
)
def test_measure_coercion(spark, raw, expected):
    body = f'[{{"id": "a", "current_price": {raw}}}]'
    row = P.coerce_measures(_payloads(spark, [body])).first()
    assert row.convertible and row.price_usd == expected


def test_missing_measure_is_zero_and_nan_text_is_nan(spark):
    row = P.coerce_measures(_payloads(spark, ['[{"id": "a", "market_cap": "NaN"}]'])).first()
    assert row.price_usd == 0.0 and row.market_cap_usd != row.market_cap_usd and row.convertible


@pytest.mark.parametrize("raw", ['"abc"', '" "', '"n/a"', "[1]", '{"a": 1}', '"1_000"'])
def test_unconvertible_measure_rejects_the_batch(spark, raw):
    body = f'[{{"id": "a", "current_price": {raw}}}, {{"id": "b", "current_price": 1}}]'
    df = _payloads(spark, [body])
    assert P.coerce_measures(df).where("NOT convertible").count() == 1
    fail = P.failing_batches(df).collect()
    assert [(f.reason, f.bad_records) for f in fail] == [("bad_measure", 1)]
    assert P.clean_payload_records(df).count() == 0


def test_dropped_record_with_junk_measure_does_not_fail(spark):
    body = '[{"id": "", "current_price": "junk"}, {"id": "a", "current_price": 3}]'
    df = _payloads(spark, [body])
    assert P.failing_batches(df).count() == 0
    assert [r.coin_id for r in P.clean_payload_records(df).collect()] == ["a"]


def test_payload_shapes(spark):
    bodies = ['{"id": "alpha"}', "null", "[1,", "[]", '[7, {"id": ""}]', "  [ ]  ", "", "abc", '"s"', "3", "[NaN]"]
    df = _payloads(spark, bodies)
    shape = {r.batch_id: r.reason for r in P.check_payload_shape(df).collect()}
    assert shape == {0: "not_array", 1: "not_array", 2: "not_json", 6: "not_json", 7: "not_json",
                     8: "not_array", 9: "not_array", 10: "not_json"}
    failing = {r.batch_id: (r.reason, r.bad_records) for r in P.failing_batches(df).collect()}
    assert failing == {k: ("not_array", 0) for k in shape}
    assert P.clean_payload_records(df).count() == 0


def test_ids_keep_their_exact_text(spark):
    body = '[{"id": " Alpha "}, {"id": "false"}, {"id": 5}, {"id": true}, {"id": [1]}, {"id": {"k": 1}}]'
    ids = [r.coin_id for r in P.filter_valid_id(_payloads(spark, [body])).orderBy("pos").collect()]
    assert ids == [" Alpha ", "false", "5", "true", "[1]", '{"k":1}']


def test_explode_gives_kinds_and_parsable_elements(spark):
    body = '[{"a": 1}, [2], "s", 1.5, true, null]'
    rows = P.explode_payload(_payloads(spark, [body])).orderBy("pos").collect()
    assert [r.kind for r in rows] == ["object", "array", "string", "number", "boolean", "null"]
    assert [json.loads(r.element) for r in rows] == [{"a": 1}, [2], "s", 1.5, True, None]


def test_object_field_count_counts_distinct_keys(spark):
    rows = P.filter_object_records(_payloads(spark, ['[{}, {"a": 1, "a": 2, "b": 3}, 4]'])).orderBy("pos").collect()
    assert [(r.pos, r.n_fields) for r in rows] == [(0, 0), (1, 2)]


def test_cleaning_plan_stays_in_the_jvm_and_shuffles_no_bodies(spark):
    df = P.clean_payload_records(_payloads(spark, [DIRTY]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle, on the payload id, for the per-payload verdict; bodies never cross it.
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(batch_id" in plan
    below_exchange = plan.split("Exchange hashpartitioning(batch_id")[1].split("\n")[1]
    assert "body" not in below_exchange.split("]")[0]
    # The body is parsed in a single projection.
    assert plan.count("parseJson") <= 2 and "Generate posexplode" in plan


def test_text_after_the_json_value_rejects_the_body(spark):
    from pyspark.sql import functions as F

    from coinstack.functions.json_values import parse

    # Bodies damaged on purpose for this test.
    bodies = ["[1] x", "[] []", "[1],", '[{"id":"a"}][{"id":"b"}]', "[1],[2]", "], [", "", None]
    bodies += ["[]", " [1] \n", "null", '{"a": 1}', "7"]
    table = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", parse(F.col("body")).isNotNull().alias("ok"))
    assert [r.ok for r in table.collect()] == [False] * 8 + [True] * 5
