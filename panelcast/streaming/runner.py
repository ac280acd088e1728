"""Helpers for reading input tables as file streams and processing all available micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.folders import is_folder, run_stage, join_path
from panelcast.sources.tables import SCHEMAS, read_parquet, read_table, get_table_path

BYTES_PER_BATCH_SETTING = "spark.panelcast.bytesPerBatch"
_DEFAULT_BYTES_PER_CORE = 128 << 20
_REPLAY_FILE_COUNT = 3


def _prepare_replay_folder(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> str:
    """Split a single-file table into several files for replay, preserving row order, and return their folder."""

    def write_replay_files(path: str) -> None:
        df = read_table(spark, data_dir, name)
        rows_per_file = math.ceil(df.count() / _REPLAY_FILE_COUNT)
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            path
        )

    return run_stage(spark, join_path(folder, "replay", name), write_replay_files)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> DataFrame:
    """Read an input table as a stream. A folder is watched for new files; a single file is split and replayed from `folder`."""
    path = get_table_path(data_dir, name)
    schema = read_parquet(spark, path, SCHEMAS[name]).schema
    if is_folder(spark, path):
        default_bytes = _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        rate_limit = {
            "maxBytesPerTrigger": spark.conf.get(
                BYTES_PER_BATCH_SETTING, str(default_bytes)
            )
        }
    else:
        path = _prepare_replay_folder(spark, data_dir, name, folder)
        rate_limit = {"maxFilesPerTrigger": 1}
    # With the default maxFileAge, Spark ignores new files whose modification time is over a week older than the latest.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run `process_batch` on all currently available micro-batches, checkpointing progress in `folder`."""
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", join_path(folder, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
