"""Partition sizing, hot key detection and salted joins for skewed tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.folders import materialize, get_size_bytes

ROWS_PER_TASK_SETTING = "spark.panelcast.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Cap the number of salted keys to bound the broadcast size. Any remaining key accounts for
# less than 1 in 50,000 rows and is joined unsalted.
_MAX_HOT_KEYS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Enough salts per partition to distribute a key evenly; more would only replicate its lookup rows further.
_SALTS_PER_PARTITION = 16
# Each is the on-disk size of a few hundred thousand rows, which a task can sort several times over in memory.
BAR_BYTES_PER_TASK = 4 << 20
FEATURE_BYTES_PER_TASK = 32 << 20
_MAX_SAMPLED_FILES = 64


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which adaptive query execution would otherwise size by bytes."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_partition_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of `bytes_per_task` partitions in the input files of `df` from a sample of file sizes."""
    files = sorted(df.inputFiles())
    sample = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    total_bytes = (
        sum(get_size_bytes(df.sparkSession, unquote(file)) for file in sample)
        * len(files)
        // max(len(sample), 1)
    )
    return total_bytes // bytes_per_task


def repartition_by_size(
    df: DataFrame, bytes_per_task: int, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition by `keys`, with about one partition per `bytes_per_task` of the input files of `source` or `df`.

    Windows and aggregations on these keys reuse the shuffle, so their task size does not grow with the table.
    A table that would get no more partitions than there are cores is returned unchanged.
    """
    num_partitions = estimate_partition_count(source or df, bytes_per_task)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or a materialized table by `keys` if it has fewer partitions than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )


def materialize_with_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize a table that will be read repeatedly, with at least one partition per core."""
    materialized = materialize(df)
    repartitioned = ensure_min_parallelism(materialized, *keys)
    return materialized if repartitioned is materialized else materialize(repartitioned)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int, weight: Column | None = None
) -> DataFrame:
    """Return the keys with more than `max_rows` rows and the number of `_salts` needed to stay within that limit.

    The result is capped so it can be broadcast. For pre-aggregated input, each row counts as `weight` rows.
    """
    row_count = F.count("*") if weight is None else F.sum(weight)
    salt_counts = df.groupBy(*keys).agg(F.ceil(row_count / max_rows).alias("_salts"))
    return (
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Approximate `find_hot_keys` from a sample, returning None if there are no hot keys.

    The sampled counts only choose between equivalent plans and never affect results.
    """
    max_sampled_rows = min(max_rows, _SAMPLED_ROWS_PER_HOT_KEY)
    sample = df.select(*keys).sample(fraction=max_sampled_rows / max_rows, seed=0)
    hot_keys = find_hot_keys(sample, keys, max_sampled_rows).toArrow()
    return df.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def has_large_group(df: DataFrame, group_keys: Sequence[str]) -> bool:
    return (
        estimate_hot_keys(df, group_keys, get_rows_per_task(df.sparkSession))
        is not None
    )


def assign_salts(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    max_salts: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column to both tables that splits up the rows of each hot key in `facts`.

    The salt is a hash of the `spread_by` columns and the input partition ID, so even duplicate rows are
    distributed and task retries are deterministic. A key's lookup rows are replicated once per salt.
    """
    keys = hot_keys.drop("_salts").columns
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(max_salts))
    # A row with a null join key never matches, so it can take any salt.
    has_null_key = reduce(or_, [F.isnull(key) for key in keys])
    fact_salt = F.pmod(
        F.xxhash64(*spread_by, F.spark_partition_id()),
        F.when(has_null_key, max_salts).otherwise(num_salts),
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_facts = (
        facts.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("_salt", fact_salt)
        .drop("_salts")
    )
    salted_lookup = (
        lookup.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return salted_facts, salted_lookup


def get_salt_limit(spark: SparkSession) -> int:
    return _SALTS_PER_PARTITION * get_cpu_bound_partition_count(spark)


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    fan_out: int = 1,
    max_salts: int = 2**31 - 1,
    counted_on: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both tables and their join keys, salted as needed so that no key of `facts` overloads a task.

    `fan_out` is the approximate maximum number of `lookup` rows per key. Hot keys are salted by `assign_salts`.
    They are detected on `facts`; if that is expensive, materialize it or pass a stored superset as `counted_on`.
    """
    keys = list(keys)
    max_rows = max(1, get_rows_per_task(facts.sparkSession) // fan_out)
    hot_keys = estimate_hot_keys(
        facts if counted_on is None else counted_on, keys, max_rows
    )
    if hot_keys is None:
        return facts, lookup, keys
    salted_facts, salted_lookup = assign_salts(
        facts, lookup, hot_keys, spread_by, max_salts
    )
    keys.append("_salt")
    if fan_out > 1:
        # The inputs are small relative to the output, so Spark would otherwise broadcast one and defeat the salting.
        num_partitions = get_cpu_bound_partition_count(facts.sparkSession)
        return (
            salted_facts.repartition(num_partitions, *keys),
            salted_lookup.repartition(num_partitions, *keys),
            keys,
        )
    return salted_facts, salted_lookup, keys


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    fan_out: int = 1,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `facts` as described in `salt_hot_keys`."""
    max_salts = get_salt_limit(facts.sparkSession)
    facts, lookup, salted_keys = salt_hot_keys(
        facts, lookup, keys, spread_by, fan_out, max_salts, counted_on
    )
    return facts.join(lookup, salted_keys, how).drop("_salt")
