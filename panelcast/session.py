"""SparkSession setup for the CLI and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a wide plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def build_session(
    app_name: str = "panelcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with convenient defaults. Jobs do not require them and run on any classic session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def limit_arrow_batches(spark: SparkSession, batch_bytes: int) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # Leave headroom: a batch includes the row that exceeds the limit, and Arrow doubles a buffer that overflows.
        spark.conf.set(_BATCH_BYTES_SETTING, str(batch_bytes * 7 // 8))


def limit_file_splits(spark: SparkSession, split_bytes: int) -> None:
    """Limit the input bytes scanned per task, unless the session already configures it."""
    if spark.conf.get(_SPLIT_BYTES_SETTING, None) is None:
        spark.conf.set(_SPLIT_BYTES_SETTING, str(split_bytes))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run a small number of independent `jobs` concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def map_concurrently(spark: SparkSession, job: Callable, arguments: Sequence) -> list:
    """Call `job` concurrently on a small number of `arguments`, so short stages can use otherwise idle task slots."""
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]
