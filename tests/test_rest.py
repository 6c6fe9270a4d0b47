"""The fetch policy with a fake transport and a fake sleep; no network is used."""

from __future__ import annotations

import pytest

from coinstack.sources.rest import (
    FeedEndpoint,
    FetchError,
    FetchPolicy,
    PayloadShapeError,
    RateLimitedError,
    fetch_batch,
    fetch_snapshots,
    id_batches,
)

KEY = "made-up-secret-123"  # a fake access key, made up for the test
END = FeedEndpoint(api_key=KEY)


class Fake:
    def __init__(self, responses):
        self.responses, self.calls = list(responses), []

    def __call__(self, url, timeout):
        self.calls.append(url)
        r = self.responses.pop(0)
        if isinstance(r, Exception):
            raise r
        return r


def _run(responses):
    fake, waits = Fake(responses), []
    try:
        out = fetch_batch(["a", "b"], END, fake, waits.append, FetchPolicy())
    except Exception as err:  # the test inspects the failure below
        out = err
    return out, len(fake.calls), waits


def test_success_first_call():
    out, calls, waits = _run([(200, '[{"id": "a"}]')])
    assert calls == 1 and waits == [] and out["records"] == 1
    assert KEY not in out["url"] and "x_demo_key=REDACTED" in out["url"]


def test_retries_then_succeeds():
    out, calls, waits = _run([(500, "oops"), TimeoutError("slow"), (200, "[]")])
    assert calls == 3 and waits == [2.0, 4.0] and out["attempts"] == 3


def test_gives_up_after_three_attempts():
    out, calls, waits = _run([(500, f"bad {KEY}")] * 3)
    assert isinstance(out, FetchError) and calls == 3 and waits == [2.0, 4.0]
    assert KEY not in str(out)


def test_rate_limit_fails_at_once():
    out, calls, waits = _run([(429, "slow down")])
    assert isinstance(out, RateLimitedError) and calls == 1 and waits == []


def test_object_body_fails_at_once():
    out, calls, _ = _run([(200, '{"error": 1}')])
    assert isinstance(out, PayloadShapeError) and calls == 1


def test_error_text_mentioning_429_is_retried():
    out, calls, _ = _run([(500, "upstream said 429"), (200, "[]")])
    assert calls == 2 and out["records"] == 0


def test_empty_id_list_fails_before_any_call():
    fake = Fake([])
    with pytest.raises(ValueError):
        fetch_batch([], END, fake, lambda s: None)
    assert fake.calls == []


def test_batches_respect_the_size_and_cover_every_id(spark):
    ids = spark.range(0, 103).selectExpr("concat('coin-', id) AS coin_id")
    batches = id_batches(ids, 10, buckets=3).collect()
    assert all(len(b.coins) <= 10 for b in batches)
    assert sorted(c for b in batches for c in b.coins) == sorted(f"coin-{i}" for i in range(103))


def test_parallel_fetch_records_each_batch(spark):
    ids = spark.range(0, 12).selectExpr("concat('c', id) AS coin_id")

    def transport(url, timeout):
        return (429, "no") if "c0" in url.split("ids=")[1].split("&")[0].split("%2C") else (200, "[]")

    out = fetch_snapshots(id_batches(ids, 5), END, transport, lambda s: None).collect()
    assert sum(len(r.coins) for r in out) == 12
    assert sum(1 for r in out if r.error) == 1 and all(KEY not in (r.url or "") for r in out)


def test_feed_data_source_reads_one_row_per_batch(spark):
    from coinstack.sources.rest import register_feed_source

    register_feed_source(spark)
    df = (
        spark.read.format("coin_feed")
        .option("ids", "a,b,c,boom,e")
        .option("batch_size", "2")
        .option("api_key", KEY)
        .option("backoff_seconds", "0")
        .option("transport", "tests.fake_feed:answer")
        .load()
    )
    rows = sorted(df.collect(), key=lambda r: r.batch_id)
    assert [r.coins for r in rows] == [["a", "b"], ["c", "boom"], ["e"]]
    assert [r.error is None for r in rows] == [True, False, True]
    assert rows[1].body is None and "503" in rows[1].error and rows[0].attempts == 1
    assert all(KEY not in (r.url or "") for r in rows)


def test_unreadable_response_is_retried():
    out, calls, _ = _run([(200, '[{"id": "a"'), (200, "[]")])
    assert calls == 2 and out["records"] == 0
