"""Approximate answers against exact brute-force answers, within their stated bounds."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from coinstack.operators.market import with_returns
from coinstack.operators.model import train_and_score
from coinstack.operators.sketches import (
    approx_distinct_coins_per_day,
    approx_quote_heavy_hitters,
    approx_return_quantiles,
)
from coinstack.sources.tables import read_input


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_distinct_coins_within_five_percent(spark, sf01):
    quotes = read_input(spark, sf01, "market_quotes")
    est = {r.date: r.est_coins for r in approx_distinct_coins_per_day(quotes).collect()}
    exact = {
        r.date: r.n
        for r in quotes.where("id IS NOT NULL AND id != ''")
        .groupBy(F.to_date("fetched_at").alias("date"))
        .agg(F.count_distinct("id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_return_quantiles_within_rank_error(spark, sf01):
    silver = read_input(spark, sf01, "daily_market")
    got = {r.coin_id: r for r in approx_return_quantiles(silver).collect()}
    values = {}
    for r in with_returns(silver).where("return_1d_pct IS NOT NULL").select("coin_id", "return_1d_pct").collect():
        values.setdefault(r.coin_id, []).append(r.return_1d_pct)
    assert got.keys() == values.keys()
    for coin, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[coin].returns == n
        for q, est in ((0.5, got[coin].p50), (0.95, got[coin].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, "estimate must be an observed value"
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(spark, sf01):
    quotes = read_input(spark, sf01, "market_quotes")
    n = quotes.count()
    exact = {r.id: r.c for r in quotes.where("id IS NOT NULL AND id != ''").groupBy("id")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.coin_id: r.est_quotes for r in approx_quote_heavy_hitters(quotes.repartition(7)).collect()}
    for coin, count in exact.items():
        if count >= 0.01 * n:
            assert coin in got
        if count < 0.005 * n:
            assert coin not in got
    for coin, est in got.items():
        assert abs(est - exact[coin]) <= 0.005 * n


def test_heavy_hitters_with_many_light_ids(spark):
    # Made-up quote ids: one id holds a third of the rows, thousands of ids hold one row each.
    rows = [("hot",)] * 3000 + [(f"light-{i}",) for i in range(6000)] + [(None,)] * 50 + [("",)] * 50
    quotes = spark.createDataFrame(rows, "id string").repartition(8)
    got = {r.coin_id: r.est_quotes for r in approx_quote_heavy_hitters(quotes).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 0.005 * len(rows)


def test_direction_model_scores_every_coin_once(spark, sf01):
    silver = read_input(spark, sf01, "daily_market")
    out = train_and_score(silver).collect()
    coins = {r.coin_id for r in silver.select("coin_id").distinct().collect()}
    assert sorted(r.coin_id for r in out) == sorted(coins)
    assert all(0.0 <= r.prob_up <= 1.0 for r in out)
    assert 0.0 <= out[0].test_accuracy <= 1.0 and out[0].test_rows > 0


def test_direction_model_learns_a_pattern_and_ignores_missing_prices(spark):
    # Two rises follow each fall; every eleventh price is missing, stored as 0 or NaN.
    def price(coin, day):
        return (0.0, float("nan"))[day % 2] if (day + coin) % 11 == 0 else 100.0 + (0.0, 5.0, 10.0)[day % 3]

    rows = [(f"c{c}", date(2024, 1, 1) + timedelta(days=d), price(c, d)) for c in range(12) for d in range(200)]
    out = train_and_score(spark.createDataFrame(rows, "coin_id string, date date, price_usd double")).collect()
    assert len(out) == 12 and {r.date for r in out} == {rows[-1][1]}
    # Always guessing a rise would be right for two thirds.
    assert out[0].test_accuracy > 0.9
    assert {r.coin_id for r in out if r.price_usd is None} == {f"c{c}" for c in range(12) if (199 + c) % 11 == 0}
