"""Bronze landing, metadata redaction, the per-date JSON layout and saved-response replay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.session import new_run_dir
from coinstack.sources import bronze


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "dt string, batch_id long, fetched_at string, body string").select(
        F.to_date("dt").alias("dt"), "batch_id", F.to_timestamp("fetched_at").alias("fetched_at"), "body"
    )


def test_landing_replaces_each_landed_date_whole(spark):
    path = f"{new_run_dir(spark, 't-land')}/payloads"
    body = ' [ {"id": "a"} ]\n'  # kept byte for byte, white space included
    bronze.land_payloads(
        _payloads(spark, [("2024-01-01", 1, "2024-01-01 01:00:00", body), ("2024-01-02", 2, "2024-01-02 01:00:00", "{}")]),
        path,
    )
    bronze.land_payloads(_payloads(spark, [("2024-01-02", 3, "2024-01-02 09:00:00", "[]")]), path)
    got = {(str(r.dt), r.batch_id, r.body) for r in bronze.scan_bronze(spark, path).collect()}
    assert got == {("2024-01-01", 1, body), ("2024-01-02", 3, "[]")}
    bronze.land_payloads(_payloads(spark, []), path)
    assert {(str(r.dt), r.batch_id, r.body) for r in bronze.scan_bronze(spark, path).collect()} == got


def test_metadata_urls_are_redacted(spark):
    # Made-up request URLs with fake access keys.
    urls = [
        "https://feed.example/v1/markets?ids=a%2Cb&x_demo_key=dk_123&page=1",
        "https://feed.example/v1/markets?ids=a&x_demo_key=",
        None,
    ]
    rows = [("2024-01-01", i, "api", "2024-01-01 00:00:00", 200, u, None, None) for i, u in enumerate(urls)]
    meta = spark.createDataFrame(
        rows, "dt string, batch_id long, mode string, ts string, status_code int, url string, loaded_from string, "
        "coins array<string>"
    ).select(F.to_date("dt").alias("dt"), "batch_id", "mode", F.to_timestamp("ts").alias("requested_at_utc"),
             "status_code", "url", "loaded_from", "coins")
    path = f"{new_run_dir(spark, 't-meta')}/meta"
    bronze.land_metadata(meta, path)
    got = {r.batch_id: r.url for r in bronze.scan_metadata(spark, path).collect()}
    assert got == {
        0: "https://feed.example/v1/markets?ids=a%2Cb&x_demo_key=REDACTED&page=1",
        1: "https://feed.example/v1/markets?ids=a&x_demo_key=REDACTED",
        2: None,
    }


def test_dated_json_layout_reads_bodies_and_optional_meta(spark):
    root = new_run_dir(spark, "t-json").replace("file:", "")
    for dt, body, meta in [("2024-01-01", '[{"id": "a"}]\n', '{"mode": "api", "requested_at_utc": "2024-01-01T02:00:00Z"}'),
                           ("2024-01-02", "[]", None), ("2024-02-01", "[1]", None)]:
        os.makedirs(f"{root}/dt={dt}")
        with open(f"{root}/dt={dt}/market.json", "w") as fh:
            fh.write(body)
        if meta:
            with open(f"{root}/dt={dt}/meta.json", "w") as fh:
                fh.write(meta)
    with open(f"{root}/dt=2024-01-01/notes.txt", "w") as fh:
        fh.write("ignored")
    rows = {str(r.dt): (r.body, r.mode, str(r.requested_at_utc) if r.requested_at_utc else None)
            for r in bronze.read_dated_json_folders(spark, root, "2024-01-01", "2024-01-31").collect()}
    assert rows == {"2024-01-01": ('[{"id": "a"}]\n', "api", "2024-01-01 02:00:00"), "2024-01-02": ("[]", None, None)}


def test_replay_serves_files_and_fails_on_a_missing_path(spark):
    folder = new_run_dir(spark, "t-replay").replace("file:", "")
    os.makedirs(folder)
    with open(f"{folder}/1.json", "w") as fh:
        fh.write('[{"id": "a"}]\n\n')
    rows = bronze.replay_saved_payloads(spark, folder).collect()
    assert [(r.mode, r.body) for r in rows] == [("mock", '[{"id": "a"}]\n\n')]
    with pytest.raises(Exception):
        bronze.replay_saved_payloads(spark, f"{folder}/missing.json").collect()


def test_bronze_schema_columns(spark):
    assert list(schemas.BRONZE_COLUMNS) == ["dt", "batch_id", "fetched_at", "body"]
