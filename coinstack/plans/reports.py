"""Read-only reports over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``daily_market``, ``market_updates``, ``market_payloads``, ...) and returns
the report as a DataFrame, computed over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstack import schemas
from coinstack.operators import history, loading, market, metrics, panels, payloads, prices
from coinstack.session import configure
from coinstack.sources.tables import date_range_filter, read_input


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_input(spark, data_dir, "daily_market")


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_input(spark, data_dir, "market_payloads")


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_input(spark, data_dir, "market_updates")


# --- per-coin window metrics -------------------------------------------------


def previous_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_previous_price(_silver(spark, data_dir))


def daily_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_daily_return(_silver(spark, data_dir))


def moving_average_7_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_moving_average(_silver(spark, data_dir), 7)


def moving_average_30_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_moving_average(_silver(spark, data_dir), 30)


# --- market reports ----------------------------------------------------------


def top_by_market_cap_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return market.top_by_market_cap(_silver(spark, data_dir), n)


def tracked_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.filter_id_universe(_silver(spark, data_dir), read_input(spark, data_dir, "coin_universe"))


def silver_range_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return market.scan_silver_range(_silver(spark, data_dir), start, end)


def latest_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.latest_snapshot_per_coin(_silver(spark, data_dir))


def coin_return_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.coin_return_summary(_silver(spark, data_dir))


def top_movers_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return market.top_movers_per_day(_silver(spark, data_dir), n)


def crossovers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.moving_average_crossovers(_silver(spark, data_dir))


def market_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_totals_per_day(_silver(spark, data_dir))


def dominance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_cap_dominance(_silver(spark, data_dir))


def price_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_gap_report(_silver(spark, data_dir))


def symbol_name_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_name_changes(_silver(spark, data_dir))


def universe_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.universe_coverage_per_day(_silver(spark, data_dir), read_input(spark, data_dir, "coin_universe"))


def price_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_trend_fit(_silver(spark, data_dir))


# --- loader checks -----------------------------------------------------------


def null_key_batches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.check_keys_not_null(_updates(spark, data_dir))


def repeated_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.check_keys_unique(_updates(spark, data_dir))


def last_wins_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.dedupe_keys_last_wins(_updates(spark, data_dir))


# --- payload cleaning --------------------------------------------------------


def payload_elements_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.explode_payload(_payloads(spark, data_dir))


def object_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.filter_object_records(_payloads(spark, data_dir))


def valid_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.filter_valid_id(_payloads(spark, data_dir))


def market_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.project_market_fields(_payloads(spark, data_dir))


def coerced_measures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.coerce_measures(_payloads(spark, data_dir))


def payload_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.check_payload_shape(_payloads(spark, data_dir))


def record_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_record_rejects(_payloads(spark, data_dir))


def failing_batches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.failing_batches(_payloads(spark, data_dir))


def loaded_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.count_loaded_rows(payloads.clean_payload_records(_payloads(spark, data_dir)))


def empty_load_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.plans.silver import empty_dates_of

    return empty_dates_of(payloads.record_rows(_payloads(spark, data_dir)))


# --- intraday quotes -----------------------------------------------------------


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_input(spark, data_dir, "market_quotes")


def distinct_quotes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.quotes import dedupe_quotes

    return dedupe_quotes(_quotes(spark, data_dir))


def stale_quotes_report(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    from coinstack.operators.quotes import stale_quotes

    return stale_quotes(_quotes(spark, data_dir), lag_seconds)


def distinct_coins_estimate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.sketches import approx_distinct_coins_per_day

    return approx_distinct_coins_per_day(_quotes(spark, data_dir))


def heavy_hitters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.sketches import approx_quote_heavy_hitters

    return approx_quote_heavy_hitters(_quotes(spark, data_dir))


def return_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.sketches import approx_return_quantiles

    return approx_return_quantiles(_silver(spark, data_dir))


# --- fetch audits ---------------------------------------------------------------


def fetch_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.audit import fetch_batch_audit

    return fetch_batch_audit(_payloads(spark, data_dir), read_input(spark, data_dir, "fetch_meta"))


def requested_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.audit import requested_vs_returned_ids

    p = _payloads(spark, data_dir)
    return requested_vs_returned_ids(p, read_input(spark, data_dir, "fetch_meta"), payloads.clean_payload_records(p))


def price_direction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.model import train_and_score

    return train_and_score(_silver(spark, data_dir))


# --- prices and data quality ------------------------------------------------------


def price_candles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_candles(_quotes(spark, data_dir))


def contradicted_prices_report(spark: SparkSession, data_dir: str, percent: float = 5.0) -> DataFrame:
    return prices.contradicted_prices(_silver(spark, data_dir), _quotes(spark, data_dir), percent)


def market_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.cap_weighted_index(_silver(spark, data_dir))


def coin_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.coin_risk(_silver(spark, data_dir))


def freshness_report(spark: SparkSession, data_dir: str, until=None) -> DataFrame:
    """Days since the last row and price change over the stored and the recent silver rows."""
    recent = read_input(spark, data_dir, "recent_market")
    return prices.freshness_per_coin(prices.newest_rows(_silver(spark, data_dir), recent), until)


def quarantine_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Rejected payloads and dropped elements of both collectors, for operators to review."""

    def of(origin: str) -> DataFrame:
        bodies = read_input(spark, data_dir, f"{origin}_payloads").where(date_range_filter("dt", start, end))
        return payloads.quarantine_report(bodies).select(F.lit(origin).alias("origin"), "*")

    configure(spark)
    return of("market").union(of("archive"))


def silver_versions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that a coin's day went through as it was fetched again."""
    rows = payloads.clean_records(_payloads(spark, data_dir), ("fetched_at",))
    return history.row_versions(rows, schemas.KEY, schemas.SILVER_UPDATED, ("fetched_at", "batch_id", "pos"))


# --- histories for backtests and models -------------------------------------------


def price_panel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.daily_price_panel(_silver(spark, data_dir))


def crossover_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.crossover_backtest(_silver(spark, data_dir))


def point_in_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each day as known on that day, from stored and recent silver and its corrections."""
    recent = read_input(spark, data_dir, "recent_market")
    return panels.point_in_time_metrics(prices.newest_rows(_silver(spark, data_dir), recent), _updates(spark, data_dir))


def coin_profiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from coinstack.operators.quotes import coin_profiles

    return coin_profiles(_quotes(spark, data_dir), read_input(spark, data_dir, "coin_universe"))
