"""Turbulence (Kritzman and Li, 2010): how unusual a day's returns are relative to the trailing year.

The score is the squared Mahalanobis distance z' pinv(C) z, where z is the day's returns minus their
lookback means and C is the lookback covariance. It depends on all tickers jointly, but the full
ticker-by-ticker matrix is never needed. The score is invariant to orthogonal transformations of the tickers,
so any number of them can be replaced by the R factor of their returns, which has no more rows than dates:

1. Each task splits its tickers' returns into date blocks and factorises them, with a separate
   factor for each cohort of tickers that enter the universe on the same date of the block.
2. For a wide universe, salted shuffles merge the factors, as in a tall-and-skinny QR (TSQR).
3. One task per block scores its dates from factors whose size depends only on the lookback.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.defaults import LOOKBACK
from panelcast.functions.timestamps import date_literal
from panelcast.operators.calendar import ticker_window
from panelcast.operators.returns import (
    build_centred_windows,
    build_return_matrix,
    iter_stable_spans,
    build_universe_lookup,
    pack_universe_series,
)
from panelcast.operators.series import to_list_array, to_matrix
from panelcast.operators.skew import get_cpu_bound_partition_count, get_rows_per_task
from panelcast.sources.folders import materialize

# Eigenvalues below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12
# Number of earlier positive scores required before turbulence is reported.
WARM_UP_SCORES = 3

# Each block includes its lookback, so longer blocks shuffle less data but are only practical for narrow universes.
_BLOCK_DATES = 64
_NARROW_BLOCK_DATES = 1024
_NARROW_UNIVERSE = 48
_TICKERS_PER_STEP = 256
# Factorising only compresses the returns if a task has many more tickers than a block has dates.
_TICKERS_PER_TASK = 8192
# Per-task memory limits for buffered partial factors and for the lookback windows scored at once.
_HELD_BYTES = 48 << 20
_HISTORY_BYTES = 4 << 20
_FACTORS_PER_BATCH = 8
# A table row uses about as much memory as this many matrix elements.
_NUMBERS_PER_ROW = 8
_FACTOR_KEY = ("universe", "start", "stop", "entry")
_FACTOR_SCHEMA = "universe bigint, start bigint, stop bigint, entry bigint, tickers bigint, factor binary"
_SCORE_SCHEMA = "universe bigint, date_idx bigint, tickers_used bigint, score double"


def _compute_gram_factor(returns: np.ndarray) -> np.ndarray:
    """Return a matrix with the same Gram matrix as `returns` and no more rows than columns."""
    nonzero_rows = returns[returns.any(axis=1)]
    return (
        np.linalg.qr(nonzero_rows, mode="r")
        if len(nonzero_rows) > nonzero_rows.shape[1]
        else nonzero_rows
    )


def _stack_factors(factors: Sequence[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(factors)).reshape(-1, width)


def _reduce_cohort_factors(
    cohorts: Iterable[tuple[tuple, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce each key's returns to a factor, flushing all buffered factors whenever they exceed the memory limit."""
    buffer: dict[tuple, tuple[int, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            chunk = [
                buffer.popitem() for _ in range(min(len(buffer), _FACTORS_PER_BATCH))
            ]
            rows = [
                (*key, num_tickers, _compute_gram_factor(returns).tobytes())
                for key, (num_tickers, returns) in chunk
            ]
            yield pa.record_batch(
                dict(zip((*_FACTOR_KEY, "tickers", "factor"), map(list, zip(*rows))))
            )

    buffered_bytes = 0
    for key, returns in cohorts:
        num_tickers, previous_rows = buffer.get(key, (0, returns[:0]))
        rows = np.vstack([previous_rows, returns[returns.any(axis=1)]])
        if len(rows) > 2 * rows.shape[1]:
            rows = _compute_gram_factor(rows)
        buffer[key] = num_tickers + len(returns), rows
        buffered_bytes += rows.nbytes - previous_rows.nbytes
        if buffered_bytes > _HELD_BYTES:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def _block_factors(series: DataFrame, calendars: DataFrame, lookback: int) -> DataFrame:
    """Compute partial factors within each partition, keyed by universe, date block and entry position."""
    lookup = build_universe_lookup(series, calendars)

    def iter_cohorts(batch: pa.RecordBatch) -> Iterator[tuple[tuple, np.ndarray]]:
        universe, (calendar, num_tickers) = batch["universe"][0].as_py(), lookup(batch)
        returns, entry_positions = build_return_matrix(batch, calendar, lookback)
        block_size = (
            _NARROW_BLOCK_DATES if num_tickers <= _NARROW_UNIVERSE else _BLOCK_DATES
        )
        for start in range(
            entry_positions.min() - (entry_positions.min() - lookback) % block_size,
            returns.shape[1],
            block_size,
        ):
            stop = min(start + block_size, returns.shape[1])
            clipped_entries = np.maximum(entry_positions, start)
            for entry in set(clipped_entries[clipped_entries < stop].tolist()):
                yield (universe, start, stop, entry), returns[
                    clipped_entries == entry, start - lookback : stop
                ]

    def iter_universe_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("universe")
            _, offsets, counts = np.unique(
                batch["universe"].to_numpy(), return_index=True, return_counts=True
            )
            for offset, stop in zip(offsets, offsets + counts):
                for start in range(offset, stop, _TICKERS_PER_STEP):
                    yield batch[start : min(start + _TICKERS_PER_STEP, stop)]

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _reduce_cohort_factors(
            cohort
            for chunk in iter_universe_chunks(batches)
            for cohort in iter_cohorts(chunk)
        )

    return series.mapInArrow(factorise_partition, _FACTOR_SCHEMA)


def _merge_factors(factors: DataFrame, tickers: int, lookback: int) -> DataFrame:
    """Tree-reduce the factors until one block of a universe with `tickers` members fits in a single task."""
    width = lookback + _BLOCK_DATES
    max_rows = max(
        2 * width, _NUMBERS_PER_ROW * get_rows_per_task(factors.sparkSession) // width
    )

    def merge_group(group: pa.Table) -> pa.Table:
        key = {name: group[name][0].as_py() for name in (*_FACTOR_KEY, "salt")}
        merged = _compute_gram_factor(
            _stack_factors(
                group["factor"].to_pylist(), lookback + key["stop"] - key["start"]
            )
        )
        return pa.Table.from_pylist(
            [
                {
                    **key,
                    "tickers": sum(group["tickers"].to_pylist()),
                    "factor": merged.tobytes(),
                }
            ]
        )

    num_rows = tickers
    factors = factors.withColumn("salt", F.spark_partition_id().cast("bigint"))
    while tickers > max_rows and num_rows > width:
        num_salts = math.ceil(num_rows / max_rows)
        grouped = factors.withColumn("salt", F.col("salt") % num_salts).groupBy(
            *_FACTOR_KEY, "salt"
        )
        factors = grouped.applyInArrow(merge_group, f"{_FACTOR_SCHEMA}, salt bigint")
        num_rows = num_salts * width
    return factors.drop("salt")


def _compute_mahalanobis(
    history: np.ndarray, current: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's score and the weights w over its lookback window such that pinv(C) z = history @ w.

    The covariance has the same non-zero eigenvalues as the date-by-date Gram matrix, so only
    the smaller of the two is decomposed.
    """
    _, num_rows, num_lags = history.shape
    transposed = history.transpose(0, 2, 1)
    eigvals, eigvecs = np.linalg.eigh(
        history @ transposed if num_rows <= num_lags else transposed @ history
    )
    inv_eigvals = np.divide(
        1,
        eigvals,
        out=np.zeros_like(eigvals),
        where=eigvals > tolerance * eigvals[:, -1:],
    )
    if num_rows <= num_lags:
        projections = np.vecmat(current, eigvecs)
        scores = (projections**2 * inv_eigvals).sum(axis=1)
        weights = np.vecmat(np.matvec(eigvecs, projections * inv_eigvals**2), history)
    else:
        projections = np.vecmat(np.vecmat(current, history), eigvecs)
        scores = ((projections * inv_eigvals) ** 2).sum(axis=1)
        weights = np.matvec(eigvecs, projections * inv_eigvals**2)
    return (num_lags - 1) * scores, (num_lags - 1) * weights


def _compute_scores(
    series: DataFrame,
    calendars: DataFrame,
    lookback: int,
    tolerance: float,
    with_weights: bool = False,
) -> DataFrame:
    """Score every date from position `lookback` on, given the two tables returned by `pack_universe_series`."""
    if lookback < 3:
        raise ValueError("The lookback must be at least 3 sessions")

    def score_block(group: pa.Table) -> pa.Table:
        universe, start, stop = (
            group[name][0].as_py() for name in ("universe", "start", "stop")
        )
        entry_positions = group["entry"].to_numpy()
        ticker_counts = group["tickers"].to_numpy()
        factors = np.array(group["factor"].to_pylist(), dtype=object)
        positions = np.arange(start, stop)
        scores = np.zeros(len(positions))
        weights = np.zeros((len(positions), lookback))
        active_rows = np.empty((0, lookback + len(positions)))
        max_rows = min(ticker_counts.sum(), 2 * active_rows.shape[1])
        max_dates = min(
            _BLOCK_DATES,
            max(1, _HISTORY_BYTES // (max_rows * lookback * active_rows.itemsize)),
        )
        for begin, end in iter_stable_spans(
            entry_positions, start, stop, lookback, max_dates
        ):
            active_rows = np.vstack(
                [
                    active_rows,
                    _stack_factors(
                        factors[entry_positions == begin], active_rows.shape[1]
                    ),
                ]
            )
            if len(active_rows) > 2 * active_rows.shape[1]:
                active_rows = _compute_gram_factor(active_rows)
            if len(active_rows):
                span = slice(begin - start, end - start)
                history, current = build_centred_windows(
                    active_rows[:, span.start : span.stop + lookback], begin, lookback
                )
                scores[span], weights[span, -history.shape[2] :] = _compute_mahalanobis(
                    history, current, tolerance
                )
        columns = {
            "universe": np.full(len(positions), universe),
            "date_idx": positions,
            "tickers_used": (positions[:, None] >= entry_positions) @ ticker_counts,
            "score": scores,
        }
        return pa.table(
            {**columns, "weights": to_list_array(weights)} if with_weights else columns
        )

    max_tickers = calendars.agg(F.max("tickers")).first()[0] or 0
    if "calendar" not in series.columns:
        num_cores = series.sparkSession.sparkContext.defaultParallelism
        series = series.coalesce(
            num_cores * (1 + max_tickers // (num_cores * _TICKERS_PER_TASK))
        )
    # Adjacent blocks cost about the same, so assign them to partitions round-robin.
    num_partitions = get_cpu_bound_partition_count(series.sparkSession)
    partition_id = F.pmod(
        F.hash("universe") + F.floor(F.col("start") / _BLOCK_DATES),
        F.lit(num_partitions),
    ).cast("int")
    return (
        _merge_factors(
            _block_factors(series, calendars, lookback), max_tickers, lookback
        )
        .withColumn("lane", partition_id)
        .repartitionById(num_partitions, "lane")
        .groupBy("lane", "universe", "start")
        .applyInArrow(
            score_block,
            (
                f"{_SCORE_SCHEMA}, weights array<double>"
                if with_weights
                else _SCORE_SCHEMA
            ),
        )
    )


def compute_turbulence_index(
    bars: DataFrame,
    members: DataFrame | None = None,
    lookback: int = LOOKBACK,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """Compute `tickers_used`, the raw `score` and `turbulence` (the score, or 0 during warm-up) per calendar date.

    If `members` is given, each watchlist is scored on its own tickers and calendar.
    """
    series, calendars = pack_universe_series(bars, members)
    preceding_window = (
        Window.partitionBy("universe")
        .orderBy("date_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_warmed_up = (
        F.count_if(F.col("score") > 0).over(preceding_window) >= WARM_UP_SCORES
    )
    index = (
        calendars.select(
            "universe", F.posexplode("calendar").alias("date_idx", "trade_date")
        )
        .join(
            _compute_scores(series, calendars, lookback, tolerance),
            ["universe", "date_idx"],
            "left",
        )
        .na.fill(0, ["tickers_used", "score"])
        .withColumn("turbulence", F.when(is_warmed_up, F.col("score")).otherwise(0.0))
        .drop("date_idx")
    )
    return (
        index.drop("universe")
        if members is None
        else index.withColumnRenamed("universe", "watchlist_id")
    )


def with_turbulence(panel: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Add market `turbulence` computed from the panel itself. The broadcast table has only one row per date."""
    market_index = materialize(
        compute_turbulence_index(panel, lookback=lookback).select(
            "trade_date", "turbulence"
        )
    )
    return panel.join(F.broadcast(market_index), "trade_date").select(
        *panel.columns, "turbulence"
    )


def with_previous_bar(bars: DataFrame) -> DataFrame:
    """Add the date and close of the ticker's previous bar, so returns can be computed from any date range alone."""
    lag_columns = {"previous_date": "trade_date", "previous_close": "close_price"}
    return bars.withColumns(
        {
            name: F.lag(column).over(ticker_window())
            for name, column in lag_columns.items()
        }
    )


def session_activity(lagged_bars: DataFrame) -> DataFrame:
    """Count the reporting tickers and the first-time tickers per date, given the output of `with_previous_bar`."""
    first_bar_count = F.count_if(F.isnull("previous_date")).alias("first_bars")
    return lagged_bars.groupBy("trade_date").agg(
        F.count("*").alias("tickers_reported"), first_bar_count
    )


def compute_turbulence_since(
    first: date,
    activity: DataFrame,
    load_bars: Callable[[DataFrame], DataFrame],
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Incrementally compute the market's `tickers_reported`, `tickers_used` and `turbulence` from `first` on.

    Only the trailing year before `first` is read where possible. `activity` is the `session_activity` of all
    dates, and `load_bars` returns `with_previous_bar` rows covering at least the dates passed to it.
    """
    day = F.col("trade_date")
    target_dates = activity.filter(F.col("trade_date") >= date_literal(first)).drop(
        "first_bars"
    )
    num_required = 1 + lookback + WARM_UP_SCORES
    prior_dates = [
        row.trade_date
        for row in activity.filter(day < date_literal(first))
        .orderBy(day.desc())
        .take(num_required)
    ]
    if len(prior_dates) == num_required:
        cutoff = date_literal(prior_dates[-1])
        recent = load_bars(activity.filter(day >= cutoff)).filter(day >= cutoff)
        gap_bars = recent.filter((day > cutoff) & (F.col("previous_date") < cutoff))
        closes = recent.select("ticker", day, "close_price").union(
            gap_bars.select("ticker", cutoff, "previous_close")
        )
        index = materialize(compute_turbulence_index(closes, lookback=lookback))
        if (
            index.filter(
                day.isin(prior_dates[:WARM_UP_SCORES]) & (F.col("score") > 0)
            ).count()
            == WARM_UP_SCORES
        ):
            # Tickers without a recent bar do not affect the score, but still count towards `tickers_used`.
            eligibility_window = Window.orderBy(day).rowsBetween(
                Window.unboundedPreceding, -lookback - 1
            )
            ticker_counts = activity.select(
                day, F.sum("first_bars").over(eligibility_window).alias("tickers_used")
            )
            return target_dates.join(ticker_counts, "trade_date").join(
                index.select(day, "turbulence"), "trade_date"
            )
    # The trailing year alone cannot confirm that warm-up is complete, so fall back to a full recompute.
    return target_dates.join(
        compute_turbulence_index(load_bars(activity), lookback=lookback).drop("score"),
        "trade_date",
    )


def compute_score_contributions(
    bars: DataFrame, lookback: int = LOOKBACK, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Decompose each date's market score by ticker, as the element-wise product of z and pinv(C) z.

    pinv(C) z is a weighted sum over the dates of the lookback window. The weights, `lookback` values per
    calendar date, are broadcast, so each ticker needs only its own returns.
    """
    series, calendars = pack_universe_series(bars)
    scores = (
        _compute_scores(series, calendars, lookback, tolerance, with_weights=True)
        .toArrow()
        .sort_by("date_idx")
    )
    weights_bc = bars.sparkSession.sparkContext.broadcast(
        to_matrix(scores["weights"]) if scores.num_rows else None
    )
    lookup = build_universe_lookup(series, calendars)

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ticker_row in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            calendar, _ = lookup(ticker_row)
            returns, (entry,) = build_return_matrix(ticker_row, calendar, lookback)
            num_sessions = returns.shape[1]
            # Process the ticker's first eligible date separately, since its lookback window may be shorter.
            for begin, end in ((entry, entry + 1), (entry + 1, num_sessions)):
                if begin >= num_sessions:
                    break
                history, current = build_centred_windows(
                    returns[:, begin - lookback : end], begin, lookback
                )
                weights = weights_bc.value[
                    begin - lookback : end - lookback, -history.shape[2] :
                ]
                yield pa.record_batch(
                    {
                        "trade_date": calendar[begin:end],
                        "ticker": pa.repeat(ticker_row["ticker"][0], end - begin),
                        "excess_return": current[:, 0],
                        "contribution": current[:, 0]
                        * np.vecdot(history[:, 0], weights),
                    }
                )

    return series.mapInArrow(
        compute_contributions,
        "trade_date date, ticker string, excess_return double, contribution double",
    )


def find_turbulent_episodes(index: DataFrame, universe: str) -> DataFrame:
    """Find runs of consecutive dates above the 90th percentile of each universe's positive turbulence."""
    turbulence = F.col("turbulence")
    rank_window = Window.partitionBy(universe).orderBy(F.desc("turbulence"))
    universe_window = Window.partitionBy(universe)
    date_window = Window.partitionBy(universe).orderBy("trade_date")
    # The ceil(9n/10)-th smallest of n values has floor(n/10) values ranked above it.
    is_threshold = F.row_number().over(rank_window) - 1 == F.floor(
        F.count_if(turbulence > 0).over(universe_window) / 10
    )
    return (
        index.withColumn("is_threshold", is_threshold)
        .withColumn(
            "is_turbulent",
            turbulence
            > F.max(F.when(F.col("is_threshold"), turbulence)).over(universe_window),
        )
        .withColumn("calm_dates", F.count_if(~F.col("is_turbulent")).over(date_window))
        .filter("is_turbulent")
        .groupBy(universe, "calm_dates")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("sessions"),
            F.max(turbulence).alias("peak_turbulence"),
            F.min_by("trade_date", F.struct(-turbulence, "trade_date")).alias(
                "peak_date"
            ),
        )
        .drop("calm_dates")
    )
