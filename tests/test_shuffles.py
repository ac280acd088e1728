"""Tests for the shuffles, partitioning and output size of the feature jobs. All prices are synthetic."""

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import turbulence
from panelcast.operators.bars import newest_bars
from panelcast.operators.indicators import compute_indicators
from panelcast.plans import indicators, inputs
from panelcast.sources.csv_files import write_csv
from panelcast.sources.folders import get_size_bytes
from panelcast.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.made_up_tables import (
    SESSIONS,
    make_clean_bars,
    random_walk,
    write_rows,
    write_tables,
)

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def many_tasks_dir(spark, tmp_path, monkeypatch) -> str:
    """Write price bars and lower the bytes-per-task target so that they need two tasks per core."""
    rng = np.random.default_rng(8)
    input_dir = write_tables(
        tmp_path,
        price_bars=make_clean_bars(
            {ticker: random_walk(rng, SESSIONS) for ticker in "ABCD"}
        ),
    )
    bytes_per_task = get_size_bytes(spark, inputs.get_bars_path(input_dir)) // (
        2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(inputs, "BAR_BYTES_PER_TASK", bytes_per_task)
    return input_dir


def test_deduplication_and_indicators_share_one_shuffle(spark, many_tasks_dir, capsys):
    actual = compute_indicators(inputs.load_series(spark, many_tasks_dir))
    actual.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        actual,
        compute_indicators(inputs.load_bars(spark, many_tasks_dir)),
        rtol=0,
        atol=0,
    )


def test_hot_tickers_are_deduplicated_before_repartitioning(
    spark, many_tasks_dir, tiny_tasks, capsys
):
    series = inputs.load_series(spark, many_tasks_dir)
    series.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_same_rows(series, inputs.load_bars(spark, many_tasks_dir))


@pytest.mark.parametrize("name", ["exponential_means", "directional_index"])
def test_only_hot_tickers_are_deduplicated_before_repartitioning(
    spark, tmp_path, monkeypatch, name
):
    rng = np.random.default_rng(9)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    pre_deduplicated_tickers = set()
    raw_bars = [
        bar
        for ticker in "ABCDDDDD"
        for bar in make_clean_bars({ticker: random_walk(rng, SESSIONS[:100])})
    ]
    input_dir = write_tables(
        tmp_path, price_bars=[(bar_id, *bar[1:]) for bar_id, bar in enumerate(raw_bars)]
    )

    def newest_bars_spy(df):
        if df.rdd.getNumPartitions() < num_tasks:
            pre_deduplicated_tickers.update(
                row.ticker for row in df.select("ticker").collect()
            )
        return newest_bars(df)

    monkeypatch.setattr("panelcast.operators.skew._DEFAULT_ROWS_PER_TASK", 150)
    monkeypatch.setattr(
        inputs,
        "BAR_BYTES_PER_TASK",
        get_size_bytes(spark, inputs.get_bars_path(input_dir)) // num_tasks,
    )
    monkeypatch.setattr(inputs, "newest_bars", newest_bars_spy)
    assert_same_rows(
        getattr(indicators, name)(spark, input_dir),
        run_sql(get_reference_sql(name), input_dir),
    )
    assert pre_deduplicated_tickers == {"D"}


@pytest.fixture
def many_files_dir(spark, tmp_path, monkeypatch):
    """Write 24 files of 10 bars each. Spark counts each file as at least 4 MiB, and here splits scans by size only."""
    rng = np.random.default_rng(10)
    bars = make_clean_bars(
        {ticker: random_walk(rng, SESSIONS[:60]) for ticker in "ABCD"}
    )
    (bars_dir := tmp_path / "price_bars.parquet").mkdir()
    for file_idx in range(24):
        write_rows(bars_dir / f"{file_idx}.parquet", "price_bars", bars[file_idx::24])
    bytes_per_task = get_size_bytes(spark, str(bars_dir)) // (
        2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(inputs, "BAR_BYTES_PER_TASK", bytes_per_task)
    spark.conf.unset(SPLIT_BYTES_SETTING)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.unset(SPLIT_BYTES_SETTING)


@pytest.mark.parametrize("own_split, bars_per_task", [(None, 80), ("48m", 120)])
def test_large_scan_uses_small_splits_unless_max_partition_bytes_is_set(
    spark, many_files_dir, monkeypatch, own_split, bars_per_task
):
    def read_table_with_partition_id(*args):
        return read_table(*args).withColumn("task", F.spark_partition_id())

    if own_split:
        spark.conf.set(SPLIT_BYTES_SETTING, own_split)
    monkeypatch.setattr(inputs, "read_table", read_table_with_partition_id)
    partition_sizes = (
        inputs.load_series(spark, many_files_dir).toPandas().task.value_counts()
    )
    assert partition_sizes.max() == bars_per_task and partition_sizes.sum() == 240


def test_smoothing_is_correct_when_series_spans_scan_partitions(spark, many_files_dir):
    expected = run_sql(get_reference_sql("directional_index"), many_files_dir)
    assert_same_rows(indicators.directional_index(spark, many_files_dir), expected)


def test_turbulence_factorization_uses_one_partition_per_core(
    spark, many_tasks_dir, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_block_factors = turbulence._block_factors

    def block_factors_spy(series, *args):
        partition_counts.append(series.rdd.getNumPartitions())
        return original_block_factors(series, *args)

    monkeypatch.setattr(turbulence, "_block_factors", block_factors_spy)
    turbulence.compute_turbulence_index(
        inputs.load_bars(spark, many_tasks_dir).repartition(3 * num_cores, "ticker")
    )
    assert partition_counts == [num_cores]


def test_feature_csv_compresses_better_than_gzip_level_1(
    spark, many_tasks_dir, tmp_path
):
    write_csv(
        compute_indicators(inputs.load_bars(spark, many_tasks_dir)).coalesce(1),
        tmp_path,
        "packed",
        "gzip",
    )
    (compressed,) = [file.read_bytes() for file in tmp_path.glob("packed/*.gz")]
    assert len(compressed) < 0.95 * len(gzip.compress(gzip.decompress(compressed), 1))
