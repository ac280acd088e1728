"""File system helpers for the cluster's shared storage: checkpoints, job outputs and completion markers."""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark's _SUCCESS marker can be disabled, and a stage may write several tables.
_DONE_MARKER = "_DONE"
_SETTINGS_MARKER = "_SETTINGS-"
_BYTES_PER_READER = 8 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem for `path` and the fully qualified Path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="panelcast-")
    if current_dir is None or not current_dir.startswith(
        _resolve_hadoop_path(spark, folder)[1].toString()
    ):
        sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and coalesce it based on its stored size. Use for results that may be far smaller than their input.

    Unlike a file scan, reading a plain checkpoint costs one task and one shuffle file per partition, even an empty one.
    """
    checkpointed_df = materialize(df)
    spark = df.sparkSession
    size_bytes = get_size_bytes(
        spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df.coalesce(
        max(spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_READER)
    )


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including the file system scheme."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a unique path under the shared folder if it is None."""
    if output_dir is not None:
        return str(output_dir)
    return join_path(get_shared_folder(spark), f"output-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join_path(folder, _DONE_MARKER))


def _touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_done(spark: SparkSession, folder: str) -> None:
    _touch(spark, join_path(folder, _DONE_MARKER))


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Mark `name` in `folder` as a job output and return its path. Raise if it exists and is not a previous output."""
    path = join_path(folder, name)
    marker = join_path(folder, f".{name}.output")
    if not exists(spark, marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier output and will not be replaced"
            )
        _touch(spark, marker)
    return path


def _fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of the files under `path` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def resolve_resumable_folder(
    spark: SparkSession,
    output_dir: str | None,
    *settings: object,
    inputs: Sequence[str] = (),
) -> str:
    """Resolve the output folder of a job that resumes from saved progress.

    Raises ValueError if that progress was saved with different `settings`, or if any file under `inputs` has changed since.
    """
    folder = resolve_output_folder(spark, output_dir)
    if output_dir is None:
        return folder
    fingerprint_parts = [
        *settings,
        *(_fingerprint_files(spark, path) for path in inputs),
    ]
    marker = (
        _SETTINGS_MARKER
        + hashlib.sha256("\n".join(map(str, fingerprint_parts)).encode()).hexdigest()[
            :16
        ]
    )
    if any(
        name.startswith(_SETTINGS_MARKER) and name != marker
        for name in list_names(spark, folder)
    ):
        raise ValueError(
            f"{folder} holds the progress of another job, setting or state of the input; use a new folder"
        )
    _touch(spark, join_path(folder, marker))
    return folder


def run_stage(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Call `write(folder)` and mark the folder complete, unless a previous run already did. Return the folder."""
    if not is_complete(spark, folder):
        write(folder)
        mark_done(spark, folder)
    return folder
