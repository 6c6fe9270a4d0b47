"""Keyed upserts, gold window metrics on gaps, zeros and NULLs, and incremental refresh."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.operators.loading import LoadCheckError, apply_load_defaults
from coinstack.operators.metrics import gold_metrics
from coinstack.plans import silver as silver_jobs
from coinstack.plans.jobs import start_run


def _silver_rows(spark, rows):
    df = spark.createDataFrame(
        rows,
        "coin_id string, symbol string, name string, date string, price_usd double, source string, ingested_at string",
    )
    return df.select(
        "coin_id", "symbol", "name", F.to_date("date").alias("date"), "price_usd",
        *[F.lit(1.0).alias(m) for m in schemas.MEASURES[1:]], "source",
        F.to_timestamp("ingested_at").alias("ingested_at"),
    ).select(*schemas.SILVER_COLUMNS)


def _updates(spark, rows):
    df = spark.createDataFrame(
        rows, "batch_id long, pos int, coin_id string, symbol string, date string, price_usd double, loaded_at string"
    )
    return df.select(
        "batch_id", "pos", "coin_id", "symbol", F.lit(None).cast("string").alias("name"),
        F.to_date("date").alias("date"), "price_usd", *[F.lit(2.0).alias(m) for m in schemas.MEASURES[1:]],
        F.to_timestamp("loaded_at").alias("loaded_at"),
    )


T0, T1 = "2024-01-02 00:00:00", "2024-01-03 00:00:00"


def test_upsert_inserts_updates_and_keeps_source(spark):
    run = start_run(spark, "t-upsert")
    stored = _silver_rows(spark, [("alpha", "alp", "A", "2024-01-01", 10.0, "legacy", T0),
                                  ("beta", "bet", "B", "2024-01-01", 20.0, "legacy", T0)])
    silver_jobs.seed_silver(run.silver, stored, run.path("seed"))
    batch = _updates(spark, [(1, 0, "alpha", None, "2024-01-01", 11.0, T1), (1, 1, "gamma", "gam", "2024-01-01", 30.0, T1)])
    result = silver_jobs.upsert_silver(run.silver, batch, run.path("u1"), T1, "feed")
    got = {r.coin_id: (r.symbol, r.price_usd, r.source, str(r.ingested_at)) for r in run.silver.read().collect()}
    assert got == {
        "alpha": (None, 11.0, "legacy", "2024-01-03 00:00:00"),
        "beta": ("bet", 20.0, "legacy", "2024-01-02 00:00:00"),
        "gamma": ("gam", 30.0, "feed", "2024-01-03 00:00:00"),
    }
    assert result.applied.collect()[0].rows_applied == 2
    # Loading the same batch again changes only the load time.
    silver_jobs.upsert_silver(run.silver, batch, run.path("u2"), "2024-01-04 00:00:00", "feed")
    again = {r.coin_id: (r.symbol, r.price_usd, r.source) for r in run.silver.read().collect()}
    assert again == {k: v[:3] for k, v in got.items()}


def test_null_key_batch_is_quarantined_whole(spark):
    run = start_run(spark, "t-null-batch")
    batch = _updates(spark, [(1, 0, "alpha", "a", "2024-01-01", 1.0, T1), (1, 1, None, "x", "2024-01-01", 2.0, T1),
                             (2, 0, "beta", "b", "2024-01-01", 3.0, T1)])
    result = silver_jobs.upsert_silver(run.silver, batch, run.path("u"), T1)
    assert [r.coin_id for r in run.silver.read().collect()] == ["beta"]
    assert [r.batch_id for r in result.quarantine.collect()] == [1]


def test_repeated_key_keeps_latest_submission(spark):
    run = start_run(spark, "t-last-wins")
    batch = _updates(spark, [(1, 0, "a", "x", "2024-01-01", 1.0, T1), (1, 1, "a", "y", "2024-01-01", 2.0, T1),
                             (2, 0, "a", "z", "2024-01-01", 3.0, T0)])
    silver_jobs.upsert_silver(run.silver, batch, run.path("u"), T1)
    assert [(r.symbol, r.price_usd) for r in run.silver.read().collect()] == [("y", 2.0)]


def test_key_check_rejects_repeats(spark):
    rows = _silver_rows(spark, [("a", None, None, "2024-01-01", 1.0, "s", T0)] * 2)
    with pytest.raises(LoadCheckError):
        silver_jobs.validate_keys(rows)


def test_a_large_date_is_written_by_several_tasks(spark, monkeypatch):
    from coinstack.sources import tables

    monkeypatch.setattr(tables, "ROWS_PER_FILE", 100)
    run = start_run(spark, "t-large-date")
    rows = spark.range(1000).select(F.col("id").cast("string").alias("coin_id"), F.lit("s").alias("symbol"), F.lit("n").alias("name"),
                                    F.lit(date(2024, 1, 1)).alias("date"), *[F.lit(1.0).alias(m) for m in schemas.MEASURES])
    silver_jobs.merge_into_silver(run.silver, rows, run.path("u"), T1)
    stored = run.silver.read()
    assert stored.count() == 1000 and 3 <= stored.select(F.input_file_name()).distinct().count() <= 10


def test_load_defaults_fill_absent_columns_only(spark):
    rows = spark.createDataFrame([("a", "2024-01-01", None), ("b", "2024-01-02", 3.0)],
                                 "coin_id string, date string, price_usd double")
    out = apply_load_defaults(rows, "feed").orderBy("coin_id").collect()
    assert [(r.price_usd, r.market_cap_usd, r.symbol, r.source) for r in out] == [(None, 0.0, None, "feed"),
                                                                                    (3.0, 0.0, None, "feed")]
    with pytest.raises(LoadCheckError):
        apply_load_defaults(rows.drop("date"))


def _series(spark, coin, points):
    return _silver_rows(spark, [(coin, None, None, d, p, "s", T0) for d, p in points])


def test_gap_zero_and_null_in_a_series(spark):
    pts = [("2024-01-01", 100.0), ("2024-01-02", 110.0), ("2024-01-05", 0.0), ("2024-01-06", 50.0),
           ("2024-01-07", None), ("2024-01-08", 40.0), ("2024-01-09", 60.0), ("2024-01-10", 30.0)]
    other = [("2024-01-01", 1.0), ("2024-01-03", 2.0), ("2024-01-06", 4.0)]
    silver = _series(spark, "a", pts).union(_series(spark, "b", other))
    rows = gold_metrics(silver, F.lit(T1)).where("coin_id = 'a'").orderBy("date").collect()
    got = [(r.return_1d_pct, r.ma_7, r.ma_30) for r in rows]
    expected = [(None, 100, 100), (10, 105, 105), (-100, 70, 70), (None, 65, 65), (None, 65, 65),
                (None, 60, 60), (50, 60, 60), (-50, 48.333333, 55.714286)]
    for (r, m7, m30), (er, e7, e30) in zip(got, expected):
        assert (r is None) == (er is None) and (er is None or r == pytest.approx(er))
        assert m7 == pytest.approx(e7, abs=1e-6) and m30 == pytest.approx(e30, abs=1e-6)


def test_frame_edges(spark):
    start = date(2024, 1, 1)
    silver = _series(spark, "a", [((start + timedelta(days=n - 1)).isoformat(), float(n)) for n in range(1, 36)])
    rows = {r.date.day + (31 if r.date.month == 2 else 0): r for r in gold_metrics(silver).collect()}
    for day, m7, m30 in [(1, 1, 1), (7, 4, 4), (8, 5, 4.5), (30, 27, 15.5), (31, 28, 16.5), (35, 32, 20.5)]:
        assert rows[day].ma_7 == pytest.approx(m7) and rows[day].ma_30 == pytest.approx(m30)


def test_gold_metrics_share_one_exchange(spark, sf001):
    from coinstack.sources.tables import read_input

    plan = gold_metrics(read_input(spark, sf001, "daily_market"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 1
