"""Exact quantiles, drift and correlations over entire columns, without a global sort.

Quantiles and drift both take two passes. The first builds a histogram with logarithmic bins, so the
bin count is bounded by the range of a double. The histogram identifies the few candidate bins that
can contain the result, and the second pass sorts only the values in those bins.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.defaults import QUANTILE_LEVELS
from panelcast.functions.numeric import is_finite, to_scaled_units
from panelcast.operators.ranking import with_running_totals, with_average_ranks
from panelcast.sources.folders import materialize

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_BINS_PER_LOG_UNIT = 128
_MAX_LOG = 710
_BIN_KEY = ["column_idx", "bin"]


def _bin_values(
    df: DataFrame, columns: Sequence[str], decimals: int, *extra_columns: Column
) -> DataFrame:
    """Unpivot to one row per finite value, adding its fixed-point `units` and a monotonic log-scale `bin`."""
    cells = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in columns])
    ).alias("column_idx", "value")
    log_magnitude = F.least(F.log1p(F.abs("units")), F.lit(_MAX_LOG))
    return (
        df.select(*extra_columns, cells)
        .filter(is_finite("value"))
        .withColumn("units", to_scaled_units(F.col("value"), decimals))
        .withColumn(
            "bin", (F.signum("units") * log_magnitude * _BINS_PER_LOG_UNIT).cast("int")
        )
    )


def _before(count_column: str) -> Column:
    """Return the exclusive cumulative sum of `count_column` over each column's histogram bins."""
    return F.sum(count_column).over(
        Window.partitionBy("column_idx").orderBy("bin")
    ) - F.col(count_column)


def _total_per_column(count_column: str) -> Column:
    return F.sum(count_column).over(Window.partitionBy("column_idx"))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles of each column's n finite values, interpolating linearly at index level * (n - 1).

    Returns `column_idx` (the position in `columns`), `quantile_level` and `quantile`. Indexes are zero-based.
    """
    binned = _bin_values(df, columns, 9)
    position = F.col("quantile_level") * (F.col("values") - 1)
    exploded_levels = F.explode(F.lit(list(levels)))

    def contains_index(index: Column) -> Column:
        return (F.col("lower") <= index) & (index < F.col("lower") + F.col("count"))

    def value_at(index: Column) -> Column:
        return F.max(F.when(contains_index(index), F.col("value")))

    candidate_bins = materialize(
        binned.groupBy(*_BIN_KEY)
        .count()
        .withColumns({"lower": _before("count"), "values": _total_per_column("count")})
        .withColumn("quantile_level", exploded_levels)
        .filter(contains_index(F.floor(position)) | contains_index(F.ceil(position)))
        .select(*_BIN_KEY, "lower", "values")
        .distinct()
    )
    value_counts = (
        binned.join(F.broadcast(candidate_bins), _BIN_KEY)
        .groupBy(*candidate_bins.columns, "value")
        .count()
    )
    lower_value = value_at(F.floor(position))
    upper_value = value_at(F.ceil(position))
    return (
        with_running_totals(
            value_counts, _BIN_KEY, ["value"], {"through": F.col("count")}
        )
        .withColumn("lower", F.col("lower") + F.col("through") - F.col("count"))
        .withColumn("quantile_level", exploded_levels)
        .groupBy("column_idx", "quantile_level")
        .agg(
            (
                lower_value
                + F.max(position - F.floor(position)) * (upper_value - lower_value)
            ).alias("quantile")
        )
    )


def distribution_drift(
    df: DataFrame, columns: Sequence[str], is_after: Column, decimals: int = 6
) -> DataFrame:
    """Compare each column's finite values across two periods by count, mean and Kolmogorov-Smirnov distance."""
    binned = _bin_values(df, columns, decimals, is_after.alias("is_after"))
    periods = {"before": ~F.col("is_after"), "after": F.col("is_after")}
    counts = [
        F.count_if(condition).alias(period) for period, condition in periods.items()
    ]
    sums = [
        F.sum(F.when(condition, F.col("value"))).alias(f"sum_{period}")
        for period, condition in periods.items()
    ]

    def cdf_diff(offset_before: Column | int, offset_after: Column | int) -> Column:
        """Return the empirical CDF difference (before - after), counting the given number of rows from this bin."""
        cdf_before = F.try_divide(F.col("lower_before") + offset_before, "rows_before")
        return cdf_before - F.try_divide(
            F.col("lower_after") + offset_after, "rows_after"
        )

    n_before = F.col("before")
    n_after = F.col("after")
    histogram = materialize(
        binned.groupBy(*_BIN_KEY)
        .agg(*counts, *sums)
        .withColumns({f"lower_{period}": _before(period) for period in periods})
        .withColumns(
            {f"rows_{period}": _total_per_column(period) for period in periods}
        )
        .withColumn(
            "at_edges",
            F.max(F.abs(cdf_diff(n_before, n_after))).over(
                Window.partitionBy("column_idx")
            ),
        )
    )
    candidate_bins = histogram.filter(
        F.greatest(cdf_diff(n_before, 0), -cdf_diff(0, n_after)) > F.col("at_edges")
    ).select(*_BIN_KEY, "lower_before", "lower_after", "rows_before", "rows_after")
    value_counts = (
        binned.join(F.broadcast(candidate_bins), _BIN_KEY)
        .groupBy(*candidate_bins.columns, "units")
        .agg(*counts)
    )
    within_bin_distances = (
        with_running_totals(
            value_counts,
            _BIN_KEY,
            ["units"],
            {"through_before": n_before, "through_after": n_after},
        )
        .groupBy("column_idx")
        .agg(
            F.max(
                F.abs(cdf_diff(F.col("through_before"), F.col("through_after")))
            ).alias("inside_bins")
        )
    )
    column_stats = histogram.groupBy("column_idx").agg(
        *[F.sum(period).alias(f"rows_{period}") for period in periods],
        *[
            F.try_divide(F.sum(f"sum_{period}"), F.sum(period)).alias(f"mean_{period}")
            for period in periods
        ],
        F.max("at_edges").alias("at_edges"),
    )
    features = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("column_idx", "feature")
    )
    return (
        features.join(column_stats, "column_idx", "left")
        .join(within_bin_distances, "column_idx", "left")
        .na.fill(0, ["rows_before", "rows_after"])
        .withColumn("ks_distance", F.greatest("at_edges", "inside_bins"))
        .drop("column_idx", "at_edges", "inside_bins")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are finite.

    Rows are exploded into pairs and partially aggregated in one codegen stage, so only moments are shuffled.
    """
    names = sorted(columns)
    index_pairs = list(combinations(range(len(names)), 2))
    pairs = F.inline(
        F.array(
            *[
                F.struct(F.lit(a).alias("first"), F.lit(b).alias("second"))
                for a, b in index_pairs
            ]
        )
    )
    vectors = df.select(
        F.array(*[F.col(name).cast("double") for name in names]).alias("values")
    )
    a = F.col("values")[F.col("first")]
    b = F.col("values")[F.col("second")]
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.when(
        has_variance, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )
    pair_stats = (
        vectors.select("values", pairs)
        .filter(is_finite(a) & is_finite(b))
        .groupBy("first", "second")
        .agg(F.count("*").alias("observations"), correlation.alias("correlation"))
    )
    return (
        df.sparkSession.range(1)
        .select(pairs)
        .join(pair_stats, ["first", "second"], "left")
        .select(
            F.lit(names)[F.col("first")].alias("feature_a"),
            F.lit(names)[F.col("second")].alias("feature_b"),
            F.coalesce("observations", F.lit(0)).alias("observations"),
            "correlation",
        )
    )


def daily_rank_correlations(
    df: DataFrame, columns: Sequence[str], target: str, decimals: int = 8
) -> DataFrame:
    """Compute each column's Spearman correlation with `target` per date.

    The correlation is null if the date has fewer than three rows or either column is constant.
    """
    rank_columns = [target, *columns]
    rounded = df.select(
        "trade_date",
        *[to_scaled_units(F.col(name), decimals).alias(name) for name in rank_columns],
    )

    def spearman(name: str) -> Column:
        ranks = (f"{name}_rank", f"{target}_rank")
        has_variance = [F.min(rank) < F.max(rank) for rank in ranks]
        correlation = F.try_divide(
            F.covar_pop(*ranks), F.stddev_pop(ranks[0]) * F.stddev_pop(ranks[1])
        )
        return F.when(
            (F.count("*") >= 3) & has_variance[0] & has_variance[1], correlation
        ).alias(name)

    return (
        with_average_ranks(rounded, ["trade_date"], rank_columns)
        .groupBy("trade_date")
        .agg(F.count("*").alias("tickers"), *map(spearman, columns))
        .unpivot(
            ["trade_date", "tickers"], list(columns), "indicator", "rank_correlation"
        )
        .select("trade_date", "indicator", "tickers", "rank_correlation")
    )


def daily_quantile_sketches(
    df: DataFrame, column: str, levels: Sequence[float] = QUANTILE_LEVELS
) -> DataFrame:
    """Return an approximate `quantile` of `column` and an exact `tickers` count per date and level, ignoring nulls."""
    quantiles = F.percentile_approx(column, list(levels), SKETCH_ACCURACY)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("tickers"),
            F.map_from_arrays(F.lit(list(levels)), quantiles).alias("by_level"),
        )
        .select(
            "trade_date",
            "tickers",
            F.explode("by_level").alias("quantile_level", "quantile"),
        )
    )
