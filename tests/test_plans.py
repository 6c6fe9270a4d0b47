"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from coinstack.operators.market import latest_snapshot_per_coin, scan_silver_range, top_by_market_cap
from coinstack.operators.quotes import latest_quote_per_day
from coinstack.session import new_run_dir
from coinstack.sources import bronze
from coinstack.sources.tables import read_input, silver_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_each_date_before_the_shuffle(spark, sf001):
    plan = _plan(top_by_market_cap(read_input(spark, sf001, "daily_market"), 10))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.index("Partial") > plan.index("Exchange")  # the partial limit sits below the exchange


def test_bronze_range_prunes_date_folders(spark, sf001):
    path = f"{new_run_dir(spark, 'plan-bronze')}/payloads"
    bronze.land_payloads(read_input(spark, sf001, "market_payloads"), path)
    df = bronze.scan_bronze(spark, path, "2024-01-01", "2024-01-31")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert all(str(r.dt) >= "2024-01-01" and str(r.dt) <= "2024-01-31" for r in df.collect())


def test_silver_range_pushes_the_date_filter_and_prunes_columns(spark, sf001):
    df = scan_silver_range(read_input(spark, sf001, "daily_market"), "2024-01-01", "2024-03-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01)" in _formatted(df)
    assert "ReadSchema: struct<coin_id:string,date:date,price_usd:double>" in _formatted(df)
    assert "Exchange" not in plan


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        spark_explain_mode(df)
    )


def spark_explain_mode(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")


def test_silver_range_read_prunes_partitions(spark, sf001):
    table = silver_table(spark, f"{new_run_dir(spark, 'plan-silver')}/silver")
    table.load_initial(read_input(spark, sf001, "daily_market"))
    plan = _formatted(table.read("2024-02-10", "2024-03-05"))
    assert "PartitionFilters: [isnotnull(date" in plan
    rows = table.read("2024-02-10", "2024-03-05").collect()
    assert rows and all("2024-02-10" <= str(r.date) <= "2024-03-05" for r in rows)


def test_per_key_reductions_aggregate_before_the_shuffle(spark, sf001):
    for df in (latest_snapshot_per_coin(read_input(spark, sf001, "daily_market")),
               latest_quote_per_day(read_input(spark, sf001, "market_quotes"))):
        plan = _plan(df)
        assert "partial_max_by" in plan
        assert plan.index("partial_max_by") > plan.index("Exchange")


def test_staged_records_of_one_date_read_one_month(spark, sf001):
    from coinstack.plans.silver import records_in_range, stage_records

    staged = stage_records(read_input(spark, sf001, "market_payloads"), f"{new_run_dir(spark, 'plan-rec')}/records")
    one_day = records_in_range(staged, "2024-03-05", "2024-03-05")
    assert "PartitionFilters: [isnotnull(dt_month" in _formatted(one_day)
    assert {str(r.dt) for r in one_day.select("dt").distinct().collect()} <= {"2024-03-05"}
