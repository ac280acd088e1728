"""Tests that streaming jobs recover from a mid-batch crash and process late and out-of-order files."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.catalog import JOBS
from panelcast.sources import keyed_table
from panelcast.streaming import live
from panelcast.streaming.runner import BYTES_PER_BATCH_SETTING
from panelcast.streaming.state import ticker_bucket, trade_quarter
from tests.brute_force import expected_streamed_index
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.made_up_tables import (
    BASE_TIMESTAMP,
    SESSIONS,
    make_synthetic_rows,
    make_clean_bars,
    random_walk,
    write_rows,
    write_tables,
)
from tests.stops import get_file_mtimes, crash_on_call

STREAMED_TABLES = {
    "stream_bar_upserts": ["bar_updates"],
    "stream_bar_files": ["bar_files"],
    "stream_feed_monitor": ["bar_updates"],
    "stream_indicators": ["bar_updates"],
    "stream_turbulence": ["bar_updates"],
    "stream_next_forecast": ["bar_updates"],
    "stream_forecast_errors": ["price_bars", "point_forecasts"],
}


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    spark.conf.set(BYTES_PER_BATCH_SETTING, "1")
    yield
    spark.conf.unset(BYTES_PER_BATCH_SETTING)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, made_up_dir, tmp_path, job
):
    tables = make_synthetic_rows()
    output_dir = tmp_path / "output"
    streamed_rows = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data_dir = write_tables(tmp_path, **tables)

    def write_input_files(*parts: int) -> None:
        for name, rows in streamed_rows.items():
            order = np.random.default_rng(8).permutation(len(rows))
            for part in parts:
                write_rows(
                    tmp_path / f"{name}.parquet" / f"{part}.parquet",
                    name,
                    [rows[i] for i in order[part::3]],
                )

    # Each micro-batch upserts into several tables; inject the crash between two of those writes.
    write_input_files(0, 1)
    with crash_on_call(keyed_table, "mark_done", 4), pytest.raises(
        StreamingQueryException
    ):
        JOBS[job](spark, data_dir, output_dir)
    write_input_files(2)
    expected = (
        run_sql(get_reference_sql(job), data_dir)
        if get_reference_sql(job)
        else JOBS[job](spark, made_up_dir)
    )
    assert_same_rows(JOBS[job](spark, data_dir, output_dir), expected)
    assert sorted(
        path.name for path in (output_dir / "progress" / "commits").glob("[0-9]*")
    ) == ["0", "1", "2"]

    mtimes_before = get_file_mtimes(output_dir)
    JOBS[job](spark, data_dir, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("job", live.__all__)
def test_update_reads_and_writes_only_affected_partitions(spark, tmp_path, job):
    rng = np.random.default_rng(9)
    output_dir = tmp_path / "output"
    day = SESSIONS[-1]
    closes = {f"T{i}": random_walk(rng, SESSIONS[:-1]) for i in range(40)}
    forecasts = [
        (1, ticker, 0, f"{origin} 00:00:00-05:00", *[50.0] * 5)
        for ticker in closes
        for origin in SESSIONS
    ]
    updates = [
        (update_id, ticker, day, *[51.0] * 4, 1, BASE_TIMESTAMP)
        for update_id, ticker in enumerate(closes)
    ]
    for name, rows in (
        ("price_bars", make_clean_bars(closes)),
        ("point_forecasts", forecasts),
        ("bar_updates", updates),
    ):
        write_rows(tmp_path / f"{name}.parquet" / "0.parquet", name, rows)
    data_dir = write_tables(
        tmp_path, model_checkpoints=make_synthetic_rows()["model_checkpoints"]
    )
    options = {"lookback": 5} if job == "stream_turbulence" else {}
    JOBS[job](spark, data_dir, output_dir, buckets=4, **options)

    update = (10**6, "T7", day, *[60.0] * 4, 1)
    if job == "stream_forecast_errors":
        write_rows(
            tmp_path / "price_bars.parquet" / "1.parquet",
            "price_bars",
            [(*update, 0.0, 0.0, BASE_TIMESTAMP)],
        )
    else:
        write_rows(
            tmp_path / "bar_updates.parquet" / "1.parquet",
            "bar_updates",
            [(*update, BASE_TIMESTAMP)],
        )
    update_key_df = spark.sql(f"SELECT 'T7' AS ticker, DATE '{day}' AS trade_date")
    bucket, quarter = update_key_df.select(ticker_bucket(4), trade_quarter()).first()
    affected_partitions = {
        f"bucket={bucket}",
        f"quarter={quarter}",
        f"cell={4 * quarter + bucket}",
    }

    def list_unaffected_files() -> set:
        files = (
            file
            for column in ("bucket", "quarter", "cell")
            for file in output_dir.rglob(f"{column}=*/*.parquet")
        )
        return {file for file in files if file.parent.name not in affected_partitions}

    # Temporarily corrupt the files in unaffected partitions so that any attempt to read them fails.
    original_contents = {file: file.read_bytes() for file in list_unaffected_files()}
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    JOBS[job](spark, data_dir, output_dir, **options)
    assert len(original_contents) > 5 and list_unaffected_files() == set(
        original_contents
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    expected = (
        run_sql(get_reference_sql(job), data_dir)
        if get_reference_sql(job)
        else expected_streamed_index(data_dir, **options)
    )
    assert_same_rows(JOBS[job](spark, data_dir, output_dir, **options), expected)


def test_single_file_is_replayed_in_multiple_micro_batches(spark, small_dir, tmp_path):
    JOBS["stream_bar_upserts"](spark, small_dir, tmp_path)
    assert len(list((tmp_path / "progress" / "commits").glob("[0-9]*"))) == 3


def test_stream_can_start_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "bar_updates.parquet").mkdir()
    assert (
        JOBS["stream_bar_upserts"](spark, str(tmp_path), tmp_path / "output").count()
        == 0
    )
    write_rows(
        tmp_path / "bar_updates.parquet" / "0.parquet",
        "bar_updates",
        make_synthetic_rows()["bar_updates"],
    )
    expected = run_sql(get_reference_sql("stream_bar_upserts"), str(tmp_path))
    assert_same_rows(
        JOBS["stream_bar_upserts"](spark, str(tmp_path), tmp_path / "output"), expected
    )
