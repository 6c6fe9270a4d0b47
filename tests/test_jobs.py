"""Load reports, failure paths and recovery of the multi-step jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.plans import silver as silver_jobs
from coinstack.plans.backfill import EmptyLoadError, daily_run, day_by_day_backfill, resumable_backfill
from coinstack.plans.jobs import start_run
from coinstack.sources.tables import read_marker

T0, T1 = "2024-01-10 00:00:00", "2024-01-11 00:00:00"


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, dt string, fetched_at string, body string").select(
        F.to_date("dt").alias("dt"), "batch_id", F.to_timestamp("fetched_at").alias("fetched_at"), "body"
    )


def _rec(coin, price):
    return {"id": coin, "symbol": coin[:3], "name": coin.title(), "current_price": price,
            "market_cap": price * 10, "total_volume": 1, "price_change_percentage_24h": 0.5}


# Made-up payloads: day 1 has a good and a later fetch, day 2 only a rejected
# body and a bad measure, day 3 an empty array.
PAYLOADS = [
    (1, "2024-01-01", "2024-01-01 01:00:00", json.dumps([_rec("alpha", 1.0), _rec("beta", 2.0)])),
    (2, "2024-01-01", "2024-01-01 05:00:00", json.dumps([_rec("alpha", 1.5)])),
    (3, "2024-01-02", "2024-01-02 01:00:00", '{"error": "throttled"}'),
    (4, "2024-01-02", "2024-01-02 02:00:00", json.dumps([_rec("alpha", 1.0) | {"current_price": "n/a"}])),
    (5, "2024-01-03", "2024-01-03 01:00:00", "[]"),
]


def test_bronze_load_reports_quarantine_counts_and_empty_dates(spark):
    run = start_run(spark, "t-b2s")
    result = silver_jobs.bronze_to_silver(run.silver, _payloads(spark, PAYLOADS), run.path("w"), run_ts=T1)
    silver = {(r.coin_id, str(r.date)): r.price_usd for r in run.silver.read().collect()}
    assert silver == {("alpha", "2024-01-01"): 1.5, ("beta", "2024-01-01"): 2.0}
    quarantine = {(r.batch_id, r.reason, r.bad_records) for r in result.quarantine.collect()}
    assert quarantine == {(3, "not_array", 0), (4, "bad_measure", 1)}
    applied = {str(r.date): (r.rows_submitted, r.batches, r.coins) for r in result.applied.collect()}
    assert applied == {"2024-01-01": (3, 2, 2)}
    empty = {str(r.dt): (r.payloads, r.rejected) for r in result.empty_dates.collect()}
    assert empty == {"2024-01-02": (2, 2), "2024-01-03": (1, 0)}


def test_a_coin_missing_from_a_refetch_keeps_its_row(spark):
    run = start_run(spark, "t-keep")
    silver_jobs.bronze_to_silver(run.silver, _payloads(spark, PAYLOADS[:1]), run.path("w1"), run_ts=T0)
    silver_jobs.bronze_to_silver(run.silver, _payloads(spark, PAYLOADS[1:2]), run.path("w2"), run_ts=T1)
    rows = {r.coin_id: (r.price_usd, str(r.ingested_at)) for r in run.silver.read().collect()}
    assert rows == {"alpha": (1.5, T1), "beta": (2.0, T0)}


def test_empty_day_fails_after_landing_bronze_and_changes_nothing(spark):
    run = start_run(spark, "t-empty-day")
    payloads = _payloads(spark, PAYLOADS)
    meta = spark.createDataFrame([], schemas.FETCH_META)
    daily_run(run.silver, run.gold, payloads, meta, run.path("bronze"), run.path("d1"), "2024-01-01", T0)
    before_silver = sorted(map(tuple, run.silver.read().collect()))
    before_gold = sorted(map(tuple, run.gold.read().collect()))
    with pytest.raises(EmptyLoadError):
        daily_run(run.silver, run.gold, payloads, meta, run.path("bronze"), run.path("d2"), "2024-01-02", T1)
    assert sorted(map(tuple, run.silver.read().collect())) == before_silver
    assert sorted(map(tuple, run.gold.read().collect())) == before_gold
    landed = spark.read.parquet(run.path("bronze/payloads")).select("batch_id").collect()
    assert {r.batch_id for r in landed} == {1, 2, 3, 4}


MORE = PAYLOADS + [
    (6, "2024-01-05", "2024-01-05 01:00:00", json.dumps([_rec("alpha", 3.0), _rec("gamma", 4.0)])),
    (7, "2024-02-01", "2024-02-01 01:00:00", json.dumps([_rec("beta", 5.0)])),
]


class Crash(RuntimeError):
    pass


def test_backfill_recovers_from_a_crash_during_publish(spark):
    payloads = _payloads(spark, MORE)
    straight = start_run(spark, "t-straight")
    resumable_backfill(straight.silver, straight.gold, payloads, straight.path("w"), run_ts=T1)

    run = start_run(spark, "t-crash")
    work = run.path("w")
    # 2024-01-05 crashes after its merged month is staged and recorded, before the
    # table is touched; earlier dates are done by then.
    publish = run.silver.publish_staged
    calls = []

    def crashing_publish(path, *size):
        if "2024-01-05" not in path:
            return publish(path)
        calls.append(path)
        raise Crash("lost the executor while publishing")

    run.silver.publish_staged = crashing_publish
    with pytest.raises(Crash):
        resumable_backfill(run.silver, run.gold, payloads, work, run_ts=T1)
    assert read_marker(spark, f"{work}/progress/staged/2024-01-05") == calls[0]
    assert "2024-01-05" not in {str(r.date) for r in run.silver.read().collect()}
    run.silver.publish_staged = publish
    # Another load writes a later date of the same month before the restart.
    late = _payloads(spark, [(99, "2024-01-20", "2024-01-20 01:00:00", json.dumps([_rec("zeta", 7.0)]))])
    silver_jobs.bronze_to_silver(run.silver, late, run.path("late"), run_ts=T1)
    resumable_backfill(run.silver, run.gold, payloads, work, run_ts=T1)
    cols = [c for c in schemas.SILVER_COLUMNS if c != "ingested_at"]
    for a, b in ((run.silver, straight.silver), (run.gold, straight.gold)):
        keep = [c for c in a.columns if c not in ("ingested_at", "updated_at")]
        assert a.read().where("coin_id = 'zeta'").count() == 1
        assert a.read().where("coin_id <> 'zeta'").select(*keep).exceptAll(b.read().select(*keep)).count() == 0
        assert b.read().select(*keep).exceptAll(a.read().select(*keep)).count() == 0
    assert run.silver.read().count() == 6 and len(cols) == 9


def _silver_rows(table):
    cols = [c for c in schemas.SILVER_COLUMNS if c != "ingested_at"]
    return sorted((tuple(r) for r in table.read().select(*cols).collect()), key=repr)


def test_failed_key_check_leaves_the_table_unchanged(spark):
    from coinstack.operators.loading import LoadCheckError

    run = start_run(spark, "t-failed-check")
    silver_jobs.bronze_to_silver(run.silver, _payloads(spark, PAYLOADS), run.path("w"), run_ts=T0)
    before = _silver_rows(run.silver)
    dup = run.silver.read().select("coin_id", "symbol", "name", "date", *schemas.MEASURES)
    with pytest.raises(LoadCheckError):
        silver_jobs.merge_into_silver(run.silver, dup.union(dup), run.path("w2"), T1)
    assert _silver_rows(run.silver) == before


@pytest.mark.parametrize("kind", ["day by day", "resumable"])
def test_each_more_date_costs_a_backfill_one_job(spark, kind):
    def jobs_for(n_dates: int) -> int:
        days = [f"2024-03-{d:02d}" for d in range(1, n_dates + 1)]
        payloads = _payloads(spark, [(i, d, f"{d} 01:00:00", json.dumps([_rec("alpha", i + 1.0)])) for i, d in enumerate(days)])
        run = start_run(spark, "t-jobs")
        group = f"{run.root}-{n_dates}"
        spark.sparkContext.setJobGroup(group, "backfill")
        try:
            if kind == "resumable":
                resumable_backfill(run.silver, run.gold, payloads, run.path("w"), run_ts=T1)
                times = {T1}
            else:
                day_by_day_backfill(run.silver, run.gold, payloads, run.path("w"))
                times = {f"2024-03-{d:02d} 00:00:00" for d in range(2, n_dates + 2)}
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        rows = run.silver.read().collect()
        assert len(rows) == run.gold.read().count() == n_dates and {str(r.ingested_at) for r in rows} == times
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(9) - jobs_for(3) <= 6


def test_a_resumable_backfill_publishes_dates_side_by_side(spark):
    import threading

    payloads = _payloads(spark, [(i, f"2024-03-0{i}", f"2024-03-0{i} 01:00:00", json.dumps([_rec("alpha", float(i))])) for i in (1, 2, 3, 4)])
    run = start_run(spark, "t-side-by-side")
    publish, together = run.silver.publish_staged, threading.Barrier(4, timeout=60)

    def meeting_publish(path, *size):
        together.wait()
        publish(path, *size)
        together.wait()
        raise Crash("stopped before the date was recorded as done")

    run.silver.publish_staged = meeting_publish
    with pytest.raises(Crash):
        resumable_backfill(run.silver, run.gold, payloads, run.path("w"), run_ts=T0)
    assert run.silver.read().count() == 4
    run.silver.publish_staged = publish
    resumable_backfill(run.silver, run.gold, payloads, run.path("w"), run_ts=T1)
    assert sorted(r.price_usd for r in run.silver.read().collect()) == [1.0, 2.0, 3.0, 4.0]
    assert run.gold.read().count() == 4
