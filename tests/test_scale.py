"""Scalability tests for hot-key salting, slicing of large groups, and query plan shape."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.indicators import compute_indicators
from panelcast.operators.ranking import (
    with_running_totals,
    with_average_ranks,
    with_lag,
)
from panelcast.operators.skew import ROWS_PER_TASK_SETTING, salted_join, salt_hot_keys
from panelcast.plans import end_to_end, evaluation, indicators, ingestion, market
from panelcast.plans.inputs import load_bars
from tests.comparison import assert_same_rows


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 30,000 rows, a third of them with key 0, with rows per task set to 1,000."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "1000")
    yield spark.range(0, 30_000, 1, 40).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "id", "id % 7 AS value"
    )
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_salting_distributes_identical_hot_key_rows(spark, lopsided):
    facts, lookup, join_keys = salt_hot_keys(
        lopsided.select("key"), spark.range(400).toDF("key"), ["key"], spread_by=["key"]
    )
    assert facts.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 3000
    assert lookup.where("key > 0").count() == 399


def test_salted_join_distributes_hot_key_fan_out_even_for_small_inputs(spark, lopsided):
    lookup = spark.range(0, 10, 1, 1).selectExpr("0 AS key", "id AS found")
    joined = salted_join(
        lopsided.coalesce(1), lookup, ["key"], spread_by=["id"], fan_out=10
    )
    partition_sizes = joined.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert partition_sizes.sum() == 10 * lopsided.where("key = 0").count()
    assert partition_sizes.max() < 0.3 * partition_sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, lopsided, how):
    lookup = spark.range(600).selectExpr("id % 300 AS key", "id AS found")
    assert_same_rows(
        salted_join(lopsided, lookup, ["key"], how, spread_by=["id"]),
        lopsided.join(lookup, "key", how),
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("group", [["key"], []], ids=["by key", "whole table"])
def test_sliced_ranking_operators_match_window_functions(lopsided, group):
    window = Window.partitionBy(*group)
    window_sums = {
        "sum": F.sum("value").over(window.orderBy(F.desc("id"))),
        "sum_total": F.sum("value").over(window),
    }
    totals = with_running_totals(
        lopsided, group, [F.desc("id")], {"sum": F.col("value")}
    )
    assert_same_rows(totals, lopsided.withColumns(window_sums))
    window_lag = F.lag("value").over(window.orderBy("id"))
    assert_same_rows(
        with_lag(lopsided, group, "id", "value", "before"),
        lopsided.withColumn("before", window_lag),
    )
    expected = lopsided.toPandas()
    expected["value_rank"] = (
        expected.groupby(group) if group else expected
    ).value.rank()
    assert_same_rows(
        with_average_ranks(lopsided, group, ["value"]).select(*expected), expected
    )


def test_all_indicators_share_one_shuffle_after_deduplication(
    spark, small_dir, plan_of
):
    plan = plan_of(
        compute_indicators(
            load_bars(spark, small_dir, start=date(2020, 1, 1), tickers=["A", "B"])
        )
    )
    assert plan.count(") Exchange") == 2
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert "Python" not in plan and "Arrow" not in plan
    assert "GreaterThanOrEqual(trade_date,2020-01-01)" in plan and "In(ticker" in plan


def test_unused_columns_are_pruned(spark, small_dir, plan_of):
    plan = plan_of(indicators.moving_averages(spark, small_dir))
    assert (
        "open_price" not in plan and "volume" not in plan and "fetched_at" not in plan
    )


def test_evaluation_pushes_down_date_filter_and_window_group_limit(
    spark, small_dir, plan_of
):
    plan = plan_of(evaluation.top_trending(spark, small_dir))
    assert "GreaterThanOrEqual(trade_date,2023" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_forecast_and_rank_prunes_columns_and_year_partitions(
    spark, small_dir, tmp_path, plan_of
):
    end_to_end.forecast_and_rank(spark, small_dir, tmp_path)
    plan = plan_of(end_to_end.load_actual_closes(spark, tmp_path, date(2023, 1, 3)))
    (filters,) = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert (
        ">= 2023" in filters
        and "ReadSchema: struct<trade_date:date,close_price:double,ticker:string>"
        in plan
    )
    assert {file.parent.name for file in tmp_path.rglob("*.csv")} == {
        "forecasts",
        "summary",
        "top_tickers",
    }


def test_min_forecast_date_filter_is_pushed_down_for_extreme_dates(
    spark, made_up_dir, plan_of
):
    assert "GreaterThanOrEqual(trade_date,000" in plan_of(
        evaluation.forecast_row_errors(spark, made_up_dir)
    )


def test_date_range_prunes_compact_bar_partitions(spark, small_dir, tmp_path, plan_of):
    ingestion.compact_price_bars(spark, small_dir, tmp_path)
    plan = plan_of(
        ingestion.read_compact_bars(spark, tmp_path, date(2022, 3, 1), date(2022, 4, 1))
    )
    (filters,) = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert ">= 2022" in filters and "<= 2022" in filters


@pytest.mark.parametrize(
    "job",
    [
        market.market_turbulence,
        market.rolling_covariance,
        market.trailing_return_moments,
    ],
)
def test_market_jobs_avoid_cross_joins(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert (
        "CartesianProduct" not in plan
        and "NestedLoop" not in plan
        and "SinglePartition" not in plan
    )
