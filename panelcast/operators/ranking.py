"""Skew-tolerant ranks, running totals and lags within groups of any size.

A window function processes each group in a single task, so these operators check group sizes first.
If a group is too large, they range-partition the data into slices, apply the window within each slice,
and adjust the result using aggregates from the group's preceding slices. Group columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.operators.skew import has_large_group, salted_join
from panelcast.sources.folders import materialize

_SLICE = "_slice"


def _prepare_window_partitions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, list[str]]:
    """Return the materialized DataFrame and window partition keys, adding a slice key if any group is too large."""
    materialized = materialize(df)
    if not has_large_group(materialized, group_by):
        return materialized, list(group_by)
    repartitioned = materialized.repartitionByRange(*group_by, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return materialize(repartitioned), [*group_by, _SLICE]


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each weight's inclusive cumulative sum as `<name>` and its group total as `<name>_total`.

    `order_by` must be unique within a group, so aggregate ties first.
    """
    partitioned, partition_keys = _prepare_window_partitions(df, group_by, order_by)
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    sums = {
        name: F.sum(weight).over(_cumulative_frame(local_window))
        for name, weight in weights.items()
    }
    sums |= {
        f"{name}_total": F.sum(weight).over(_full_frame(local_window))
        for name, weight in weights.items()
    }
    local_totals = partitioned.withColumns(sums)
    if _SLICE not in partition_keys:
        return local_totals

    cross_slice_window = Window.partitionBy(*group_by).orderBy(_SLICE)
    offsets = {
        name: F.sum(name).over(_cumulative_frame(cross_slice_window)) - F.col(name)
        for name in weights
    }
    offsets |= {
        f"{name}_total": F.sum(name).over(_full_frame(cross_slice_window)) - F.col(name)
        for name in weights
    }
    # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
    slice_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .select(
            *partition_keys,
            F.struct(*[offset.alias(name) for name, offset in offsets.items()]).alias(
                "_carried"
            ),
            F.count("*").over(_full_frame(cross_slice_window)).alias("_slices"),
        )
        .filter("_slices > 1")
    )
    return (
        local_totals.join(F.broadcast(slice_offsets), partition_keys, "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
                for name in sums
            }
        )
        .select(*df.columns, *sums)
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at `first`. `order_by` must have no ties."""
    numbered = with_running_totals(df, group_by, order_by, {output_column: F.lit(1)})
    return numbered.select(
        *df.columns,
        (F.col(output_column) + (first - 1)).cast("int").alias(output_column),
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return each group's top `n` rows, numbered from 1. Spark applies the limit per partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= n)


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's `column` within each group (null for the first row). `column` must not be null."""
    partitioned, partition_keys = _prepare_window_partitions(df, group_by, [order_by])
    lagged = partitioned.withColumn(
        output_column,
        F.lag(column).over(Window.partitionBy(*partition_keys).orderBy(order_by)),
    )
    if _SLICE not in partition_keys:
        return lagged
    # Safe to broadcast: only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    boundary_values = (
        partitioned.groupBy(*partition_keys)
        .agg(F.max_by(column, order_by).alias("_last"))
        .select(
            *partition_keys,
            F.lag("_last")
            .over(Window.partitionBy(*group_by).orderBy(_SLICE))
            .alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    joined = lagged.join(F.broadcast(boundary_values), partition_keys, "left")
    return joined.select(
        *df.columns, F.coalesce(output_column, "_carried").alias(output_column)
    )


def with_average_ranks(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a 1-based `<column>_rank` for each column, giving ties their average rank. Values must not be null."""
    ranked = materialized = materialize(df)
    if not has_large_group(materialized, group_by):
        for column in columns:
            window = Window.partitionBy(*group_by).orderBy(column)
            ranked = ranked.withColumn(
                f"{column}_rank",
                (F.rank().over(window) + F.count("*").over(window)) / 2,
            )
        return ranked
    for column in columns:
        value_counts = with_running_totals(
            materialized.groupBy(*group_by, column).count(),
            group_by,
            [column],
            {"place": F.col("count")},
        )
        ranks = value_counts.select(
            *group_by,
            column,
            (F.col("place") - (F.col("count") - 1) / 2).alias(f"{column}_rank"),
        )
        ranked = materialize(
            salted_join(ranked, ranks, [*group_by, column], spread_by=df.columns)
        )
    return ranked
