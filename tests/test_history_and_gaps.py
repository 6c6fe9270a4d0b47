"""Row versions and the repair of silver from a second collector's payloads."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.operators.history import row_versions, valid_at
from coinstack.plans import jobs, repair, reports
from coinstack.sources.tables import read_input

from conftest import assert_same_rows, spark_rows


def test_equal_neighbours_are_one_version(spark):
    rows = [(1, None, "x"), (2, None, "x"), (3, float("nan"), "x"), (4, float("nan"), "x"), (5, 1.0, "x"), (5, 1.0, "X"), (7, None, "x")]
    states = spark.createDataFrame([("k", t, i, v, s) for i, (t, v, s) in enumerate(rows)], "k string, t long, i long, v double, s string")
    states = states.withColumn("t", F.timestamp_seconds("t"))
    versions = row_versions(states, ("k",), ("v", "s"), ("t", "i"))
    got = versions.select("version", "s", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).orderBy("version")
    assert [tuple(r) for r in got.collect()] == [(1, "x", 1, 3), (2, "x", 3, 5), (3, "x", 5, 5), (4, "X", 5, 7), (5, "x", 7, None)]
    assert [r.version for r in valid_at(versions, "1970-01-01 00:00:05").collect()] == [4]
    assert valid_at(versions, "1970-01-01 00:00:00").collect() == []


def test_last_versions_equal_rebuilt_silver(spark, sf001):
    last = reports.silver_versions_report(spark, sf001).where("valid_to IS NULL")
    columns = ["coin_id", "date", *schemas.SILVER_UPDATED]
    assert_same_rows(spark_rows(last.select(columns)), spark_rows(jobs.rebuild_silver_job(spark, sf001).select(columns)), columns)


def standard_json(body):
    def reject(word):
        raise ValueError(word)

    try:
        return json.loads(body, parse_constant=reject)
    except ValueError:
        return None


def plain_measure(value):
    if not value:
        return 0.0
    if isinstance(value, (list, dict)):
        raise TypeError(value)
    return float(value)


def test_gaps_are_filled_as_plain_python_fills_them(spark, sf001):
    silver = {(r.coin_id, r.date): tuple(r) for r in read_input(spark, sf001, "daily_market").select(*schemas.SILVER_COLUMNS).collect()}
    latest = {}
    for p in read_input(spark, sf001, "archive_payloads").collect():
        body = standard_json(p.body)
        if not isinstance(body, list):
            continue
        try:
            records = [
                (r["id"], r.get("symbol"), r.get("name"), *(plain_measure(r.get(f)) for f, _ in schemas.MEASURE_FIELDS), pos)
                for pos, r in enumerate(body)
                if isinstance(r, dict) and r.get("id")
            ]
        except (TypeError, ValueError):
            continue
        for coin, symbol, name, *measures, pos in records:
            key = (coin if isinstance(coin, str) else json.dumps(coin, separators=(",", ":")), p.dt)
            name = name if name is None or isinstance(name, str) else json.dumps(name, separators=(",", ":"))
            latest[key] = max(latest.get(key, ()), ((p.fetched_at, p.batch_id, pos), symbol, name, *measures), key=lambda x: x[:1])
    run = jobs.seeded_run(spark, sf001, "t-gaps")
    archive = read_input(spark, sf001, "archive_payloads")
    result = repair.fill_silver_gaps(run.silver, archive, run.path("one"), "2025-02-01 00:00:00")
    got = {(r.coin_id, r.date): tuple(r) for r in run.silver.read().collect()}
    assert {k: v for k, v in got.items() if k in silver and not any(isinstance(x, float) and math.isnan(x) for x in v)}.items() <= silver.items()
    added = {k: v for k, v in got.items() if k not in silver}
    assert len(got) == run.silver.read().count() and set(added) == set(latest) - set(silver) and added
    columns = ["coin_id", "date", "symbol", "name", *schemas.MEASURES]
    assert_same_rows(
        [(*k, v[1], v[2], *v[4:8]) for k, v in added.items()], [(*k, *latest[k][1:]) for k in added], columns
    )
    assert {v[8] for v in added.values()} == {"archive"}
    assert result.quarantine.count() > 0
    assert {r.date: r.rows_added for r in result.applied.collect()} == {d: sum(k[1] == d for k in added) for _, d in added}

    again = repair.fill_silver_gaps(run.silver, archive, run.path("two"), "2025-03-01 00:00:00")
    assert again.applied.count() == 0 and run.silver.read().count() == len(got)
    assert run.silver.read().where("ingested_at >= '2025-03-01'").count() == 0
