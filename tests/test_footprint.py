"""Tests for the storage, shuffle and memory footprint of the jobs. All prices are synthetic."""

import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData
from panelcast.operators import comovement, turbulence
from panelcast.operators.bars import upsert_bars
from panelcast.operators.indicators import compute_indicators
from panelcast.plans import indicators, inputs, market
from panelcast.sources.folders import get_size_bytes
from tests.comparison import assert_same_rows
from tests.made_up_tables import SESSIONS, make_clean_bars, random_walk, write_tables

TICKERS = "ABCD"


@pytest.fixture
def walks_dir(tmp_path) -> str:
    rng = np.random.default_rng(3)
    bars = make_clean_bars({ticker: random_walk(rng, SESSIONS) for ticker in TICKERS})
    return write_tables(tmp_path, price_bars=bars, bar_updates=[])


@pytest.fixture
def shared(spark, tmp_path_factory):
    """Yield an isolated checkpoint directory containing only the files written by this test's jobs."""
    original_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoint_dir = tmp_path_factory.mktemp("own")
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(checkpoint_dir))
    yield checkpoint_dir
    spark.conf.set("spark.checkpoint.dir", original_dir)
    spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")


def count_stored_rows(directory: Path, column: str) -> int:
    """Count the rows in all Parquet files under `directory` whose schema includes `column`."""
    files = [pq.ParquetFile(path) for path in directory.rglob("*.parquet")]
    return sum(
        file.metadata.num_rows for file in files if column in file.schema_arrow.names
    )


def test_factor_reduction_memory_is_bounded_regardless_of_ticker_count(monkeypatch):
    monkeypatch.setattr(turbulence, "_HELD_BYTES", 1 << 20)
    returns = np.random.default_rng(4).normal(size=(50, 40))
    cohorts = (((i // 10, 0, 1, 0), returns) for i in range(3000))
    num_tickers, gram = 0, 0
    tracemalloc.start()
    for batch in turbulence._reduce_cohort_factors(cohorts):
        factors = turbulence._stack_factors(batch["factor"].to_pylist(), 40)
        num_tickers = num_tickers + sum(batch["tickers"].to_pylist())
        gram = gram + factors.T @ factors
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_tickers == 3000 * len(returns) and peak_bytes < 3 << 20
    np.testing.assert_allclose(gram / 3000, returns.T @ returns, atol=1e-9)


@pytest.mark.parametrize(
    "name",
    ["indicator_crossings", "macd_lines", "exponential_means", "directional_index"],
)
def test_indicator_partition_count_scales_with_input_size(
    spark, walks_dir, monkeypatch, name
):
    job = getattr(indicators, name)
    expected = job(spark, walks_dir).toArrow()
    monkeypatch.setattr(
        inputs,
        "BAR_BYTES_PER_TASK",
        get_size_bytes(spark, inputs.get_bars_path(walks_dir)) // 100,
    )
    actual = job(spark, walks_dir)
    assert actual.rdd.getNumPartitions() == 100
    assert_same_rows(actual, expected)


def test_peer_search_does_not_shuffle_each_vector_once_per_tile(spark, monkeypatch):
    returns = np.random.default_rng(5).normal(size=(2500, 60))
    shuffled_row_counts = []
    original_cogroup = GroupedData.cogroup

    def cogroup_spy(left, right):
        shuffled_row_counts.append(
            sum(side.count().toPandas()["count"].sum() for side in (left, right))
        )
        return original_cogroup(left, right)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    returns_df = spark.createDataFrame(
        pd.DataFrame({"ticker": map(str, range(2500)), "returns": returns.tolist()})
    )
    assert comovement.find_nearest_peers(
        comovement.unit_vectors(returns_df)
    ).count() == 5 * len(returns)
    assert max(shuffled_row_counts) <= 2 * np.ceil(
        np.sqrt(spark.sparkContext.defaultParallelism)
    ) * len(returns)


def test_return_moments_partition_count_scales_with_input_size(
    spark, walks_dir, monkeypatch
):
    expected = market.trailing_return_moments(spark, walks_dir).toArrow()
    bytes_per_task = get_size_bytes(spark, inputs.get_bars_path(walks_dir)) // 100
    monkeypatch.setattr(
        "panelcast.operators.returns._FILLED_BAR_BYTES_PER_TASK", bytes_per_task
    )
    actual = market.trailing_return_moments(spark, walks_dir)
    assert actual.rdd.getNumPartitions() == 100
    assert_same_rows(actual, expected)


def test_upsert_and_indicators_share_one_shuffle(spark, walks_dir, capsys):
    bars = spark.read.parquet(inputs.get_bars_path(walks_dir))
    compute_indicators(upsert_bars(bars, bars.where("bar_id % 9 = 0"))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
