"""DataFrame transformations shared by several operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.skew import (
    get_cpu_bound_partition_count,
    assign_salts,
    find_hot_keys,
    get_salt_limit,
)
from panelcast.sources.folders import materialize, materialize_compacted

BROADCAST_ROWS_CONF = "spark.panelcast.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000
_ROWS_PER_SALT = 128
_BUCKETS_PER_PARTITION = 4


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame of narrow rows is small enough to broadcast."""
    return df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )


def anti_join_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Anti-join `df` with a materialized single-column `ids_df`, broadcasting the ids if small to avoid a shuffle."""
    return df.join(
        F.broadcast(ids_df) if can_broadcast(ids_df) else ids_df, ids_df.columns, "anti"
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def deduplicate_by_key(
    df: DataFrame, key: str, value: str, keep_others: bool = False
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the smallest `value` (nulls last) for each key.

    Keys are almost always unique, so uniqueness is first checked on the key column alone to avoid shuffling values.
    """
    selected_df = (
        df if keep_others else df.select(F.col(key).cast("bigint").alias(key), value)
    )
    non_null_df = selected_df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").count() == 0:
        return non_null_df
    min_row = F.min_by(F.struct("*"), F.struct(F.isnull(value), value))
    return non_null_df.groupBy(key).agg(min_row.alias("row")).select("row.*")


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count`. Ties are kept or dropped together, avoiding a full sort."""
    materialized_df = materialize_compacted(counts_df)
    histogram_df = materialized_df.groupBy("count").agg(F.count("*").alias("rows"))
    cumulative_df = histogram_df.withColumn(
        "rows", F.sum("rows").over(Window.orderBy(F.desc("count")))
    )
    cutoff = (
        cumulative_df.filter(F.col("rows") > limit).agg(F.max("count")).first()[0] or 0
    )
    return materialized_df.filter(F.col("count") > cutoff)


def find_skewed_keys(
    facts: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    return find_hot_keys(facts, [key], _ROWS_PER_SALT, weight)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `lookup` with one row per key, salting the skewed keys of `facts` (see `find_skewed_keys`)."""
    crowded = find_skewed_keys(facts, key) if crowded is None else crowded
    salted_facts, replicated_lookup = assign_salts(
        facts, lookup, crowded, [spread_by], get_salt_limit(facts.sparkSession)
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_canonical_ids(materialized_df: DataFrame, key: str) -> DataFrame:
    """Replace `digest` with `original` (the smallest key with that digest) and `copies` (the number of such rows)."""
    canonical_df = materialized_df.groupBy("digest").agg(
        F.min(key).alias("original"), F.count("*").alias("copies")
    )
    return salted_join(materialized_df, canonical_df, "digest", key).drop("digest")


def with_group_index(
    df: DataFrame,
    key: str,
    output_col: str,
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add a contiguous 0-based index within each group, ordered by `order_by` and then by a hash of the unique `key`.

    The hash range is split into buckets that are numbered in parallel, so no task processes a whole group.
    The `order_by` columns must have low cardinality. The result does not depend on the partitioning.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_cpu_bound_partition_count(
        df.sparkSession
    )
    sort_key = hash_uniform(key, F.lit(output_col))
    bucket_cols = [*group_by, *order_by, "_bucket"]
    bucketed_df = materialize(df.withColumn("_bucket", F.floor(sort_key * num_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy(*order_by, "_bucket")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, bucket_offset.alias("_before"))
    )
    row_index = (
        F.col("_before")
        + F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(sort_key, key))
        - 1
    )
    return bucketed_df.join(offsets_df, bucket_cols).select(
        *df.columns, row_index.alias(output_col)
    )
