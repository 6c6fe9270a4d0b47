"""Price reports on small made-up tables with missing prices, gaps and repeated rows."""

from __future__ import annotations

import statistics

import pytest

from coinstack.operators.payloads import quarantine_report
from coinstack.operators.prices import cap_weighted_index, coin_risk, freshness_per_coin
from coinstack.plans.backfill import EmptyLoadError, daily_run
from coinstack.plans.jobs import start_run
from test_jobs import PAYLOADS, T0, _payloads

NAN = float("nan")
SILVER = [
    # Made-up prices; 0.0, null and NaN stand for missing ones.
    ("a", "2024-01-01", 10.0, 100.0),
    ("a", "2024-01-02", 11.0, 100.0),
    ("a", "2024-01-04", 8.8, 100.0),
    ("a", "2024-01-05", 8.8, None),
    ("b", "2024-01-01", 1.0, 300.0),
    ("b", "2024-01-02", 1.0, 300.0),
    ("b", "2024-01-04", 0.0, 300.0),
    ("c", "2024-01-05", None, 5.0),
    ("d", "2024-01-05", NAN, NAN),
]


@pytest.fixture(scope="module")
def silver(spark):
    rows = spark.createDataFrame(SILVER, "coin_id string, day string, price_usd double, market_cap_usd double")
    return rows.selectExpr("coin_id", "to_date(day) AS date", "price_usd", "market_cap_usd").repartition(3)


def test_index_weighs_by_earlier_capitalisation_and_spans_absent_days(silver):
    got = {str(r.date): (r.members, r.return_pct, r.level) for r in cap_weighted_index(silver).collect()}
    assert got["2024-01-01"] == (0, None, 100.0)
    assert got["2024-01-02"] == (2, pytest.approx(2.5), pytest.approx(102.5))
    assert got["2024-01-04"] == (1, pytest.approx(-20), pytest.approx(82))
    assert got["2024-01-05"] == (1, pytest.approx(0), pytest.approx(82))


def test_risk_of_a_coin_that_fell_and_one_that_did_not(silver):
    got = {r.coin_id: r for r in coin_risk(silver).collect()}
    assert set(got) == {"a", "b"}
    own, market = [10, -20, 0], [2.5, -20, 0]
    beta = statistics.covariance(own, market) / statistics.variance(market)
    assert (got["a"].returns, str(got["a"].trough_date)) == (3, "2024-01-04")
    assert got["a"].volatility_pct == pytest.approx(statistics.stdev(own)) and got["a"].beta == pytest.approx(beta)
    assert got["a"].max_drawdown_pct == pytest.approx(-20)
    assert tuple(got["b"])[1:] == (1, None, None, 0.0, None)


def test_freshness_ignores_missing_and_repeated_prices(silver):
    got = {r.coin_id: (r.days_since_row, r.days_since_change) for r in freshness_per_coin(silver).collect()}
    assert got == {"a": (0, 1), "b": (1, 4), "c": (0, None), "d": (0, 0)}
    assert freshness_per_coin(silver, "2024-01-02").count() == 2


def test_quarantine_lists_payloads_and_elements(spark):
    bodies = ["", '[{"id": "a"}] x', '{"id": 1}', '[NaN]', '[7, null, {"id": ""}, {"id": "x", "id": 0}, {"id": "ok"}]',
              '[{"id": "ok", "market_cap": "n/a"}, "text"]', "[]"]
    rows = [(i, "2024-01-01", "2024-01-01 00:00:00", body) for i, body in enumerate(bodies)]
    got = {(r.batch_id, r.pos): r.reason for r in quarantine_report(_payloads(spark, rows)).collect()}
    assert got == {
        (0, None): "not_json", (1, None): "not_json", (2, None): "not_array", (3, None): "not_json",
        (4, 0): "not_object", (4, 1): "not_object", (4, 2): "bad_id", (4, 3): "bad_id",
        (5, None): "bad_measure", (5, 1): "not_object",
    }


def test_an_empty_day_leaves_its_quarantine(spark):
    from coinstack import schemas

    run = start_run(spark, "t-quarantine")
    meta = spark.createDataFrame([], schemas.FETCH_META)
    with pytest.raises(EmptyLoadError):
        daily_run(run.silver, run.gold, _payloads(spark, PAYLOADS), meta, run.path("bronze"), run.path("d"), "2024-01-02", T0)
    stored = spark.read.parquet(run.path("d/quarantine")).collect()
    assert {(r.batch_id, r.reason) for r in stored} == {(3, "not_array"), (4, "bad_measure")}
