"""Streams end where the batch jobs end, whatever the micro-batch split and order."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.operators.quotes import latest_quote_per_day, with_quote_id
from coinstack.plans import jobs
from coinstack.plans import silver as silver_jobs
from coinstack.session import new_run_dir
from coinstack.sources.tables import read_input
from coinstack.streaming import alerts as alert_streams
from coinstack.streaming import quotes as quote_streams
from coinstack.streaming import silver as silver_streams
from coinstack.streaming.common import stream_table

from conftest import assert_same_rows


def _split_folder(spark, df, parts: int, seed: int) -> str:
    """Write ``df`` as ``parts`` files in a random row order, for a multi-batch stream."""
    folder = f"{new_run_dir(spark, 'split')}/input"
    df.orderBy(F.rand(seed)).repartition(parts).write.parquet(folder)
    return folder


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.mark.parametrize("parts", [1, 5])
def test_latest_price_stream_matches_batch(spark, sf001, parts):
    quotes = read_input(spark, sf001, "market_quotes")
    folder = _split_folder(spark, quotes, parts, parts)
    run = new_run_dir(spark, "t-latest")
    table = quote_streams.maintain_latest_prices(
        stream_table(spark, folder, quotes.schema), f"{run}/t", f"{run}/cp"
    )
    q = with_quote_id(quotes)
    order = F.struct("fetched_at", "batch_id", "pos")
    expected = q.groupBy(F.col("id").alias("coin_id")).agg(
        F.max_by(F.struct("fetched_at", "current_price", "last_updated"), order).alias("w")
    ).select("coin_id", "w.*")
    cols = ["coin_id", "fetched_at", "current_price", "last_updated"]
    assert_same_rows(_rows(table.read(), cols), _rows(expected, cols), cols)


def test_daily_close_stream_matches_batch(spark, sf001):
    quotes = read_input(spark, sf001, "market_quotes")
    folder = _split_folder(spark, quotes, 4, 7)
    run = new_run_dir(spark, "t-close")
    table = quote_streams.maintain_daily_closes(stream_table(spark, folder, quotes.schema), f"{run}/t", f"{run}/cp")
    latest = latest_quote_per_day(quotes)
    counts = (
        with_quote_id(quotes)
        .dropDuplicates(["batch_id", "pos"])
        .groupBy(F.col("id"), F.to_date("fetched_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("quotes"), F.min("fetched_at").alias("first_fetched_at"),
             F.max("fetched_at").alias("last_fetched_at"))
    )
    expected = latest.select("id", "date", F.col("current_price").alias("close_price")).join(counts, ["id", "date"])
    cols = ["coin_id", "date", "close_price", "quotes", "first_fetched_at", "last_fetched_at"]
    assert_same_rows(
        _rows(table.read(), cols), _rows(expected.withColumnRenamed("id", "coin_id"), cols), cols
    )


def test_payload_stream_matches_batch_load(spark, sf001):
    payloads = read_input(spark, sf001, "market_payloads")
    folder = _split_folder(spark, payloads, 6, 3)
    run = jobs.seeded_run(spark, sf001, "t-stream-payloads")
    silver_streams.stream_payloads_into_silver(
        stream_table(spark, folder, payloads.schema), run.silver, run.path("s"), run.path("cp")
    )
    expected = jobs.bronze_to_silver_job(spark, sf001)
    cols = [c for c in schemas.SILVER_COLUMNS if c != "ingested_at"]
    assert_same_rows(_rows(run.silver.read(), cols), _rows(expected, cols), cols)


def test_a_withdrawn_row_leaves_its_date_and_month(spark):
    # Made-up loader rows: batch 2 is alone on its date and month, and rejected later.
    run = jobs.start_run(spark, "t-withdrawn")
    base = spark.createDataFrame([], schemas.SILVER)
    folder = f"{new_run_dir(spark, 'withdrawn')}/in"
    parts = [
        [(1, 0, "a", "2024-01-01", 5.0), (1, 1, "a", "2024-02-01", 6.0), (2, 0, "a", "2024-02-02", 7.0), (2, 1, "b", "2024-03-01", 8.0)],
        [(2, 2, None, "2024-03-01", 9.0)],
    ]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, "batch_id long, pos int, coin_id string, date string, price_usd double").select(
            "batch_id", "pos", "coin_id", F.lit("s").alias("symbol"), F.lit("n").alias("name"), F.to_date("date").alias("date"),
            "price_usd", *[F.lit(0.0).alias(m) for m in schemas.MEASURES[1:]], F.lit("2025-01-02").cast("timestamp").alias("loaded_at"),
        ).coalesce(1).write.parquet(f"{folder}/part={i}")
        silver_streams.stream_corrections(
            stream_table(spark, folder, schemas.UPDATES), base, run.silver, run.gold, run.path("s"), run.path("cp")
        )
        assert run.silver.read().count() == run.gold.read().count() == (4, 2)[i]
    left = run.gold.read().orderBy("date").select(F.col("date").cast("string"), "price_usd").collect()
    assert [tuple(r) for r in left] == [("2024-01-01", 5.0), ("2024-02-01", 6.0)]


@pytest.mark.parametrize("seed", [1, 2])
def test_price_alerts_do_not_depend_on_arrival(spark, seed):
    # Made-up quotes of two coins, half an hour apart on average, some repeated.
    day = F.lit("2024-01-31 12:00:00").cast("timestamp")
    quotes = spark.range(400).select(
        F.col("id").alias("batch_id"),
        F.lit(0).alias("pos"),
        F.when(F.col("id") % 5 == 0, "b").otherwise("a").alias("id"),
        F.timestamp_micros(F.unix_micros(day) + F.pmod(F.xxhash64("id"), F.lit(150_000)) * 1_000_000).alias("fetched_at"),
        (100.0 + F.pmod(F.xxhash64("id", F.lit(1)), F.lit(12))).alias("current_price"),
    )
    quotes = quotes.union(quotes.where("batch_id % 7 = 0"))
    rows = sorted({(r.id, r.fetched_at, r.batch_id, r.current_price) for r in quotes.collect()})
    want = sorted(
        (now[2], old[3], now[3])
        for old, now in zip(rows, rows[1:])
        if old[0] == now[0] and (now[1] - old[1]).total_seconds() <= 1800 and abs(now[3] - old[3]) * 100 >= 5 * old[3]
    )
    root, folder = new_run_dir(spark, "t-alerts"), f"{new_run_dir(spark, 'quotes')}/landing"
    parts = quotes.withColumn("part", F.pmod(F.hash("batch_id", F.lit(seed)), F.lit(3)))
    for part in range(3):  # a restart after each part
        parts.where(F.col("part") == part).drop("part").repartition(2).write.parquet(f"{folder}/part={part}")
        stream = stream_table(spark, folder, quotes.schema)
        table = alert_streams.maintain_price_alerts(stream, root, f"{root}/checkpoint", 5.0, 1800)
    got = table.read().select("batch_id", "previous_price", "current_price").collect()
    assert len(want) > 20 and sorted(map(tuple, got)) == want


def test_payload_stream_restarts_and_ignores_late_older_fetches(spark, sf001):
    payloads = read_input(spark, sf001, "market_payloads")
    folder = f"{new_run_dir(spark, 'restart')}/landing"
    # Newest fetches land first; older fetches of the same days arrive later.
    ranked = payloads.withColumn("part", F.ntile(3).over(Window.orderBy(F.col("fetched_at").desc())))
    run = jobs.seeded_run(spark, sf001, "t-restart")
    for part in (1, 2, 3):
        ranked.where(F.col("part") == part).drop("part").write.parquet(f"{folder}/part={part}")
        silver_streams.stream_payloads_into_silver(
            stream_table(spark, folder, payloads.schema), run.silver, run.path("s"), run.path("cp")
        )
    expected = jobs.bronze_to_silver_job(spark, sf001)
    cols = [c for c in schemas.SILVER_COLUMNS if c != "ingested_at"]
    assert_same_rows(_rows(run.silver.read(), cols), _rows(expected, cols), cols)


def test_a_table_stored_as_a_folder_streams_whole(spark, sf0001, tmp_path):
    from coinstack.plans.streams import stream_fetch_audit_job

    spark.read.parquet(f"{sf0001}/fetch_meta.parquet").repartition(3).write.parquet(f"{tmp_path}/fetch_meta.parquet")
    one = stream_fetch_audit_job(spark, sf0001).collect()
    assert one and sorted(map(str, stream_fetch_audit_job(spark, str(tmp_path)).collect())) == sorted(map(str, one))


@pytest.mark.parametrize(
    ("job", "checkpoint"),
    [
        ("stream_daily_closes_job", "stream-daily-close/checkpoint"),
        ("stream_silver_to_gold_job", "stream-corrections/checkpoint"),
        ("stream_latest_prices_job", "stream-latest-price/checkpoint"),
        ("stream_payloads_to_silver_job", "stream-payloads/checkpoint/silver"),
        ("stream_fetch_audit_job", "stream-fetch-audit/checkpoint"),
        ("stream_price_alerts_job", "stream-price-alerts/checkpoint"),
    ],
)
def test_a_backlog_of_many_files_takes_one_micro_batch(spark, sf0001, tmp_path, monkeypatch, job, checkpoint):
    from coinstack.plans import streams
    from coinstack.sources.tables import list_names

    for name in ("daily_market", "fetch_meta", "market_payloads", "market_quotes", "market_updates"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(6).write.parquet(f"{tmp_path}/{name}.parquet")
    for module in (jobs, streams):
        monkeypatch.setattr(module, "new_run_dir", lambda spark, label: f"{tmp_path}/{label}")
    getattr(streams, job)(spark, str(tmp_path))
    assert [n for n in list_names(spark, f"{tmp_path}/{checkpoint}/commits") if n.isdigit()] == ["0"]


def test_daily_closes_keep_no_quotes_in_the_state_store(spark):
    from coinstack.sources.tables import list_names

    # Made-up quotes: a late one, a repeated one, and another coin on a day that is there already.
    parts = [
        [(1, 0, "a", "2024-01-01 10:00:00", 1.0), (1, 1, "b", "2024-01-02 10:00:00", 2.0)],
        [(1, 0, "a", "2024-01-01 10:00:00", 1.0), (2, 0, "a", "2024-01-01 09:00:00", 3.0), (2, 1, "a", "2024-01-02 09:00:00", 4.0)],
    ]
    root = new_run_dir(spark, "t-closes")
    for i, part in enumerate(parts):
        rows = spark.createDataFrame(part, "batch_id long, pos int, id string, fetched_at string, current_price double")
        rows = rows.withColumn("fetched_at", F.to_timestamp("fetched_at"))
        rows.coalesce(1).write.parquet(f"{root}/in/part={i}")
        table = quote_streams.maintain_daily_closes(stream_table(spark, f"{root}/in", rows.schema), f"{root}/t", f"{root}/cp")
    got = table.read().select("coin_id", F.col("date").cast("string"), "close_price", "quotes").collect()
    assert sorted(map(tuple, got)) == [("a", "2024-01-01", 1.0, 2), ("a", "2024-01-02", 4.0, 1), ("b", "2024-01-02", 2.0, 1)]
    assert not list_names(spark, f"{root}/cp/state")


def test_payload_stream_quarantines_once_and_keeps_no_state_store(spark):
    from coinstack.sources.tables import list_names

    # Made-up payloads: a broken one that arrives twice, and an older fetch that comes late.
    parts = [
        [(1, "2024-01-01", "2024-01-01 05:00:00", '[{"id": "a", "current_price": 2}]'), (2, "2024-01-01", "2024-01-01 06:00:00", "oops")],
        [(3, "2024-01-01", "2024-01-01 01:00:00", '[{"id": "a", "current_price": 9}, {"id": "b", "current_price": 3}]'),
         (2, "2024-01-01", "2024-01-01 06:00:00", "oops")],
    ]
    run = jobs.start_run(spark, "t-payload-stream")
    for i, part in enumerate(parts):
        rows = spark.createDataFrame(part, "batch_id long, dt string, fetched_at string, body string")
        rows = rows.withColumns({"dt": F.to_date("dt"), "fetched_at": F.to_timestamp("fetched_at")})
        rows.coalesce(1).write.parquet(f"{run.root}/in/part={i}")
        silver_streams.stream_payloads_into_silver(
            stream_table(spark, f"{run.root}/in", rows.schema), run.silver, run.path("s"), run.path("cp")
        )
    assert sorted((r.coin_id, r.price_usd) for r in run.silver.read().collect()) == [("a", 2.0), ("b", 3.0)]
    assert [r.batch_id for r in spark.read.parquet(run.path("s/quarantine")).collect()] == [2]
    assert not list_names(spark, run.path("cp/silver/state"))


def test_payloads_of_one_file_are_parsed_by_many_tasks(spark, monkeypatch):
    seen = []
    parse = silver_jobs.record_rows
    monkeypatch.setattr(silver_jobs, "record_rows", lambda payloads: seen.append(payloads) or parse(payloads))
    rows = [(i, "2024-01-01", "2024-01-01 05:00:00", '[{"id": "a"}]') for i in range(100)]
    payloads = spark.createDataFrame(rows, "batch_id long, dt string, fetched_at string, body string")
    payloads = payloads.withColumns({"dt": F.to_date("dt"), "fetched_at": F.to_timestamp("fetched_at")}).coalesce(1)
    silver_jobs.stage_records(payloads, f"{new_run_dir(spark, 't-spread')}/records")
    assert seen[0].select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism
