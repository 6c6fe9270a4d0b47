"""The run from feed to gold, on invented answers."""

from __future__ import annotations

import json
from datetime import date

from coinstack.plans.fetching import fetch_to_gold
from coinstack.sources.bronze import scan_bronze
from coinstack.sources.rest import FeedEndpoint, FetchPolicy, batches_for_dates
from coinstack.sources.tables import gold_table, silver_table

SAVED = "dt date, batch_id long, coins array<string>, answers array<struct<status: int, text: string, retry_after: string>>"


def test_cut_answers_are_retried_and_limited_dates_reported(spark, tmp_path):
    def body(price):
        return json.dumps([{"id": "a", "symbol": "a", "name": "A", "current_price": price}])

    first, second, third, fourth = (date(2024, 1, d) for d in (1, 2, 3, 4))
    rows = [
        (first, 1, ["a"], [(200, body(10.0)[:-1], None), (200, body(10.0), None)]),
        (second, 2, ["a"], [(429, "slow down", "60"), (200, body(1.0), None)]),
        (third, 3, ["a"], [(200, body(15.0), None)]),
        (fourth, 4, ["a"], [(200, "[]", None)]),
    ]
    silver, gold = silver_table(spark, f"{tmp_path}/silver"), gold_table(spark, f"{tmp_path}/gold")
    run = fetch_to_gold(
        spark.createDataFrame(rows, SAVED),
        silver,
        gold,
        f"{tmp_path}/bronze",
        f"{tmp_path}/work",
        endpoint=FeedEndpoint(api_key="made-up"),
        policy=FetchPolicy(backoff_seconds=0.0),
    )
    assert [(r.date, r.price_usd, r.return_1d_pct) for r in gold.read().orderBy("date").collect()] == [
        (first, 10.0, None),
        (third, 15.0, 50.0),
    ]
    (failed,) = run.failed.collect()
    assert (failed.dt, failed.status_code) == (second, 429) and "retry after 60" in failed.error
    assert {r.dt for r in run.empty_dates.collect()} == {second, fourth}
    assert {r.body for r in scan_bronze(spark, f"{tmp_path}/bronze/payloads").collect()} == {body(10.0), body(15.0), "[]"}
    assert all("made-up" not in r.url for r in spark.read.parquet(f"{tmp_path}/bronze/meta").collect())


def test_a_repeated_run_keeps_what_it_gets_no_answer_for(spark, tmp_path):
    # Made-up answers: the second run gets a new price for one coin and none for the other.
    def answer(coin, price):
        return (200, json.dumps([{"id": coin, "symbol": coin, "name": coin, "current_price": price}]), None)

    busy = (500, "busy", None)
    day = date(2024, 1, 1)
    runs = [
        [(day, 1, ["a"], [answer("a", 1.0)]), (day, 2, ["b"], [answer("b", 2.0)]), (day, 3, ["c"], [busy] * 3)],
        [(day, 1, ["a"], [answer("a", 5.0)]), (day, 2, ["b"], [busy] * 3), (day, 3, ["c"], [busy] * 3)],
    ]
    silver, gold = silver_table(spark, f"{tmp_path}/silver"), gold_table(spark, f"{tmp_path}/gold")
    for i, rows in enumerate(runs):
        run = fetch_to_gold(
            spark.createDataFrame(rows, SAVED), silver, gold, f"{tmp_path}/bronze", f"{tmp_path}/work{i}",
            endpoint=FeedEndpoint(api_key="made-up"), policy=FetchPolicy(backoff_seconds=0.0),
        )
    stored = {r.batch_id: json.loads(r.body)[0]["current_price"] for r in scan_bronze(spark, f"{tmp_path}/bronze/payloads").collect()}
    assert stored == {1: 5.0, 2: 2.0}
    assert {r.batch_id: r.status_code for r in spark.read.parquet(f"{tmp_path}/bronze/meta").collect()} == {1: 200, 2: 200, 3: None}
    assert {r.coin_id: r.price_usd for r in gold.read().collect()} == {"a": 5.0, "b": 2.0}
    assert {r.batch_id for r in run.failed.collect()} == {2, 3} and {r.batch_id for r in run.answered.collect()} == {1}


def test_batch_ids_differ_between_dates(spark):
    batches = spark.createDataFrame([(0, ["a"]), (1_000_000, ["b"])], "batch_id long, coins array<string>")
    dated = batches_for_dates(batches, [date(2024, 1, 1), date(2024, 1, 2)])
    assert dated.select("batch_id").distinct().count() == dated.count() == 4
