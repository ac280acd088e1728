"""Tests for file and table I/O: lossless round trips, schema enforcement, quarantined rows and crash recovery."""

from datetime import date
from math import inf, nan

import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelcast.catalog import JOBS
from panelcast.plans import evaluation, ingestion, panel, quantiles
from panelcast.plans.ingestion_sql import INGEST_BAR_FILES, MERGE_BAR_UPDATES
from panelcast.sources import folders, keyed_table
from panelcast.sources.csv_files import (
    read_csv,
    read_forecast_csv,
    write_csv,
    write_forecast_csv,
    write_report_csv,
)
from panelcast.sources.folders import resolve_output_folder, materialize_compacted
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import read_table
from tests.brute_force import load_reference_bars
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import make_synthetic_rows, write_tables
from tests.stops import SimulatedCrash, crash_on_call

SCHEMA = "key string, sequence int, value string"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["key"],
        newest_by=["sequence"],
        max_change_sets=3,
    )


def upsert(table: KeyedTable, *rows: tuple) -> None:
    table.upsert(table.spark.createDataFrame(rows, SCHEMA))


def test_upsert_keeps_latest_row_regardless_of_arrival_order(table):
    assert table.read().collect() == []
    upsert(table, ("a", 5, "first"), ("b", None, "seed"))
    upsert(table, ("a", 4, "late"), ("b", 1, None), ("c", 1, "new"))
    upsert(table, ("c", 1, "rewritten"))
    assert sorted(table.read().collect()) == [
        ("a", 5, "first"),
        ("b", 1, None),
        ("c", 1, "rewritten"),
    ]


def test_change_sets_are_compacted_into_one_snapshot(table):
    for sequence in range(4):
        upsert(table, ("a", sequence, "x"), (str(sequence), 0, "y"))
    assert table.read().count() == 5
    assert len(table.superseded_folders()) == 4
    assert all("-full/" in file for file in table.read().inputFiles())


def test_only_partitions_over_change_set_limit_are_compacted(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        partition_by="sequence",
        max_change_sets=2,
    )
    upsert(table, ("quiet", 0, "seed"), ("busy", 1, "seed"))
    cold_partition_files = table.read([0]).inputFiles()
    upsert(table, ("busy", 1, "second"))
    upsert(table, ("busy", 1, "third"))
    assert table.read([0]).inputFiles() == cold_partition_files
    assert all("-full/" in file for file in table.read([1]).inputFiles())
    assert sorted(table.read().select("key", "value").collect()) == [
        ("busy", "third"),
        ("quiet", "seed"),
    ]
    assert table.read([2]).collect() == [] and len(table.superseded_folders()) == 2


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_crash_during_write_leaves_table_unchanged(table, write):
    upsert(table, ("a", 1, "old"))
    with crash_on_call(keyed_table, "mark_done", 1), pytest.raises(SimulatedCrash):
        write(table, table.spark.createDataFrame([("a", 2, "new")], SCHEMA))
    assert table.read().collect() == [("a", 1, "old")]
    upsert(table, ("b", 1, "later"))
    assert sorted(table.read().collect()) == [("a", 1, "old"), ("b", 1, "later")]


def test_forecast_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic tickers that cover CSV quoting, escaping and parsing edge cases.
    tickers = [
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "#a",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\t",
        "null",
        "é",
    ]
    values = [
        None,
        nan,
        inf,
        -inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        2e-3,
        1e23,
    ] * 3
    rows = [
        (-(2**63), ticker, 2**63 - 1 - i, "x", *values[i : i + 5])
        for i, ticker in enumerate(tickers)
    ]
    forecasts_df = read_table(
        spark, write_tables(tmp_path, point_forecasts=rows), "point_forecasts"
    )
    reloaded_df = read_forecast_csv(
        spark, write_forecast_csv(forecasts_df, tmp_path, "out"), with_run=True
    )
    assert_same_rows(
        reloaded_df.select(forecasts_df.columns), forecasts_df, rtol=0, atol=0
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text().startswith("0,1,2,3,4,ticker,time_idx,date,run_id\n")


def test_forecast_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "1,0,2,3,4,ticker,time_idx,date\n1,2,3,4,5,A,6,x\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_forecast_csv(spark, str(tmp_path)).select("ticker").collect()


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "notes").write_text("mine")
    write_csv(spark.range(9), tmp_path, "numbers")
    assert read_csv(spark, write_csv(spark.range(2), tmp_path, "numbers")).count() == 2
    with pytest.raises(FileExistsError):
        write_csv(spark.range(2), tmp_path, "notes")
    assert (tmp_path / "notes").read_text() == "mine"


@pytest.mark.usefixtures("tiny_tasks")
def test_report_is_written_as_single_sorted_file(spark, tmp_path):
    write_report_csv(spark.range(500).repartition(7), tmp_path, "report", ["id"])
    (file,) = (tmp_path / "report").glob("*.csv")
    assert pd.read_csv(file).id.tolist() == list(range(500))


def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


@pytest.mark.parametrize(
    "job",
    [
        "cutoff_boundaries",
        "forecast_and_rank",
    ],
)
def test_cutoff_date_without_bars_raises(spark, small_dir, job):
    with pytest.raises(ValueError, match="No bar is dated 2023-01-01"):
        JOBS[job](spark, small_dir, cutoff=date(2023, 1, 1))


@pytest.mark.parametrize("job", ["merge_bar_updates", "stream_indicators"])
def test_job_refuses_to_resume_after_source_bars_change(spark, tmp_path, job):
    bars = make_synthetic_rows()["price_bars"]
    JOBS[job](
        spark,
        write_tables(tmp_path, price_bars=bars[:9], bar_updates=[]),
        tmp_path / "output",
    )
    with pytest.raises(ValueError, match="use a new folder"):
        JOBS[job](
            spark, write_tables(tmp_path, price_bars=bars[:10]), tmp_path / "output"
        )


@pytest.mark.parametrize(
    "weights",
    [None, [0.1] * 29, [nan] * 30, [None] * 30],
    ids=["absent", "short", "nan", "null"],
)
@pytest.mark.parametrize(
    "job",
    [
        "stream_next_forecast",
    ],
)
def test_corrupt_model_checkpoint_is_rejected(spark, small_dir, tmp_path, job, weights):
    *rows, last_row = make_synthetic_rows()["model_checkpoints"]
    write_tables(
        tmp_path,
        model_checkpoints=rows + ([(*last_row[:-1], weights)] if weights else []),
    )
    with pytest.raises(ValueError, match="Epoch 8"):
        JOBS[job](
            spark, small_dir, checkpoint=str(tmp_path / "model_checkpoints.parquet")
        )


def test_every_data_line_is_loaded_or_quarantined_once(spark, made_up_dir, tmp_path):
    ingestion.ingest_bar_files(spark, made_up_dir, tmp_path)
    loaded_df = ingestion.ingest_bar_files(spark, made_up_dir, tmp_path)
    assert_same_rows(loaded_df, run_sql(INGEST_BAR_FILES, made_up_dir))
    rejected = ingestion.rejected_lines_table(spark, tmp_path).read().toPandas()
    data_line_count = (
        ingestion.audit_bar_file_schemas(spark, made_up_dir).toPandas().data_lines.sum()
    )
    assert loaded_df.count() + len(rejected) == data_line_count
    assert rejected.line.notna().all()
    expected_reasons = {
        "no close",
        "malformed date",
        "malformed volume",
        "field count differs from the header",
    }
    assert expected_reasons < set(rejected.reason)


def test_compacted_bars_filter_by_date_range_and_invalid_rows_are_quarantined(
    spark, made_up_dir, tmp_path
):
    ingestion.compact_price_bars(spark, made_up_dir, tmp_path)
    bars = load_reference_bars(made_up_dir)
    start = date(2022, 3, 1)
    end = date(2022, 4, 1)
    march_df = ingestion.read_compact_bars(spark, tmp_path, start, end).select("bar_id")
    assert_same_rows(
        march_df,
        bars[bars.trade_date.between(start, end, inclusive="left")][["bar_id"]],
    )
    rejected = pd.read_parquet(tmp_path / "rejected_bars")
    assert (
        len(rejected)
        == ingestion.validate_price_bars(spark, made_up_dir)
        .toPandas()
        .unusable_rows.sum()
    )
    assert set(rejected.reason[rejected.ticker == "BROKEN"]) == {
        "not finite and positive: close_price"
    }


def test_merge_recovers_from_crash_and_is_idempotent(spark, made_up_dir, tmp_path):
    with crash_on_call(keyed_table, "mark_done", 2), pytest.raises(SimulatedCrash):
        ingestion.merge_bar_updates(spark, made_up_dir, tmp_path)
    expected = run_sql(MERGE_BAR_UPDATES, made_up_dir)
    for _ in range(2):
        assert_same_rows(
            ingestion.merge_bar_updates(spark, made_up_dir, tmp_path), expected
        )
    rejected = ingestion.rejected_updates_table(spark, tmp_path).read().toPandas()
    assert len(rejected) > 0 and rejected.update_id.is_unique


@pytest.mark.usefixtures("tiny_tasks")
def test_evaluation_writes_csv_reports(spark, made_up_dir, tmp_path):
    row_count = evaluation.evaluate_forecasts_same_day(
        spark, made_up_dir, tmp_path
    ).count()
    summary, top_tickers, accuracy = (
        pd.concat(
            filter(len, map(pd.read_csv, sorted((tmp_path / name).glob("*.csv"))))
        )
        for name in ("summary", "top_tickers", "accuracy")
    )
    assert len(summary) == len(accuracy) == row_count
    assert summary.set_index(["run_id", "trend_rank"]).index.is_monotonic_increasing
    assert len(top_tickers) == (summary.trend_rank <= 10).sum() < row_count
    assert list(accuracy) == [
        "run_id",
        "ticker",
        "mae",
        "mape",
        "actual_price",
        "predicted_price",
    ]


def test_watchlist_jobs_write_side_outputs(spark, made_up_dir, tmp_path):
    panel.scan_watchlist_history(spark, made_up_dir, tmp_path)
    assert set(pd.read_parquet(tmp_path / "members_without_bars").ticker) == {
        "full",
        " FULL",
        "BROKEN",
        "nobody",
    }
    panel.pivot_watchlist_closes(spark, made_up_dir, tmp_path)
    member_order = pd.read_parquet(tmp_path / "member_order").sort_values("position")
    assert member_order.ticker[member_order.watchlist_id == 5].tolist() == [
        "ENDED",
        "FULL",
        "FULL-B",
        "GAPPY",
    ]


def test_every_quantile_row_is_repaired_or_quarantined(spark, made_up_dir, tmp_path):
    repaired_df = quantiles.repair_quantile_crossing(spark, made_up_dir, tmp_path)
    rejected = pd.read_parquet(tmp_path / "rejected_forecasts")
    assert repaired_df.count() + len(rejected) == len(
        {row[:5] for row in make_synthetic_rows()["quantile_forecasts"]}
    )
    assert rejected.reason.nunique() == 3


def test_materialized_partition_count_scales_with_data_size(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    numbers_df = spark.range(0, 100, 1, 2 * num_cores)
    compacted_df = materialize_compacted(numbers_df)
    assert (
        compacted_df.rdd.getNumPartitions() == num_cores
        and sorted(compacted_df.collect()) == numbers_df.collect()
    )
    assert materialize_compacted(numbers_df.limit(0)).count() == 0
    monkeypatch.setattr(folders, "_BYTES_PER_READER", 1)
    assert materialize_compacted(numbers_df).rdd.getNumPartitions() == 2 * num_cores
