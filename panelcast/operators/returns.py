"""Calendar-aligned daily returns, and their rolling moments and covariances over a trailing year.

A date's lookback window is the `lookback` calendar dates before it, excluding the calendar's first
date, which has no returns. A ticker becomes eligible once it has a return on every date in the window.
Closes are forward-filled, so it then stays eligible until the end of the calendar.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.defaults import LOOKBACK
from panelcast.operators.calendar import (
    LONG_SERIES_BARS,
    forward_filled_returns,
    session_calendar,
)
from panelcast.operators.series import SeriesBatch, pack_series
from panelcast.operators.skew import (
    BAR_BYTES_PER_TASK,
    get_cpu_bound_partition_count,
    repartition_by_size,
    salted_join,
)
from panelcast.operators.universes import join_member_bars
from panelcast.sources.folders import materialize

_COVARIANCE_SCHEMA = "watchlist_id bigint, trade_date date, ticker_a string, ticker_b string, covariance double"
_DATES_PER_STEP = 64
# Forward-filling closes adds rows, so each task gets less input.
_FILLED_BAR_BYTES_PER_TASK = BAR_BYTES_PER_TASK // 2


def get_closes_and_calendar(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the closes and their calendar. The closes are materialized because the calendar also reads them."""
    closes = materialize(bars.select("ticker", "trade_date", "close_price"))
    return closes, session_calendar(closes)


def pack_universe_series(
    bars: DataFrame, members: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the packed closes of each `universe`, and one row per universe with its `calendar` array and
    its `tickers` count. Tasks read those two values through `build_universe_lookup`.

    Each watchlist in `members` is a universe; without `members`, the whole market is universe 0. Bars are
    packed before the join, so a ticker's bars are shuffled once regardless of how many watchlists contain it.
    """
    packed = pack_series(bars, ["close_price"])
    if members is None:
        series = materialize(packed.withColumn("universe", F.lit(0).cast("bigint")))
    else:
        series = materialize(
            join_member_bars(members, packed).withColumnRenamed(
                "watchlist_id", "universe"
            )
        )
    sessions = (
        series.select("universe", F.posexplode("trade_date").alias("time_idx", "day"))
        .groupBy("universe", "day")
        .agg(F.count_if(F.col("time_idx") == 0).alias("starters"))
    )
    agg_exprs = (
        F.sort_array(F.collect_list("day")).alias("calendar"),
        F.sum("starters").alias("tickers"),
    )
    calendars = materialize(sessions.groupBy("universe").agg(*agg_exprs))
    if members is None:
        return series, calendars
    return (
        salted_join(
            series,
            calendars,
            ["universe"],
            spread_by=["ticker"],
            fan_out=LONG_SERIES_BARS,
        ),
        calendars,
    )


def build_universe_lookup(
    series: DataFrame, calendars: DataFrame
) -> Callable[[pa.RecordBatch], tuple[pa.Array, int]]:
    """Return a function that maps a batch of one universe's series to its calendar and ticker count.

    There can be many watchlists, so their series include both as columns. The market's single row is broadcast instead.
    """
    market_bc = (
        None
        if "calendar" in series.columns
        else series.sparkSession.sparkContext.broadcast(calendars.toArrow())
    )

    def lookup(batch: pa.RecordBatch) -> tuple[pa.Array, int]:
        rows = batch if market_bc is None else market_bc.value
        return rows["calendar"][0].values, rows["tickers"][0].as_py()

    return lookup


def build_return_matrix(
    batch: pa.RecordBatch, dates: pa.Array, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the ticker-by-date return matrix for one universe's `pack_universe_series` rows, with 0 for
    missing bars. Also return each ticker's entry position: the calendar index at which it becomes eligible.
    """
    series = SeriesBatch(batch)
    calendar = dates.to_numpy(zero_copy_only=False)
    closes = series["close_price"]
    positions = calendar.searchsorted(series["trade_date"])
    return_idx = np.flatnonzero(series.time_idx > 0)
    returns = np.zeros((batch.num_rows, len(calendar)))
    returns[series.row[return_idx], positions[return_idx]] = (
        closes[return_idx] / closes[return_idx - 1] - 1
    )
    first_positions = positions[series.starts]
    return returns, np.where(
        first_positions == 0, lookback, first_positions + lookback + 1
    )


def iter_stable_spans(
    entry_positions: Sequence[int],
    start: int,
    stop: int,
    lookback: int,
    max_dates: int = _DATES_PER_STEP,
) -> Iterator[tuple[int, int]]:
    """Split the positions from `start` to `stop` into spans of up to `max_dates` with a constant ticker set
    and window length. `entry_positions` are the positions at which tickers become eligible.
    """
    boundaries = {
        *range(start, stop, max_dates),
        *map(int, entry_positions),
        lookback + 1,
        stop,
    }
    return pairwise(
        sorted(boundary for boundary in boundaries if start <= boundary <= stop)
    )


def build_centred_windows(
    returns: np.ndarray, begin: int, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable span's lookback windows (date, ticker, lag) and current returns (date, ticker), centred
    on the window means. The span starts at position `begin`; `returns` also includes the `lookback` prior dates.
    """
    windows = np.lib.stride_tricks.sliding_window_view(
        returns, lookback + 1, axis=1
    ).transpose(1, 0, 2)
    history = windows[:, :, 1 if begin == lookback else 0 : -1]
    means = history.mean(axis=2)
    return np.subtract(history, means[:, :, None], order="C"), windows[:, :, -1] - means


def compute_trailing_moments(bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Compute the mean and sample variance of each ticker's returns over each date's lookback window.

    Spark would re-aggregate a sliding frame for every row. Splitting the calendar into blocks of `lookback`
    dates makes each window a suffix of one block plus a prefix of the next, so two running sums suffice.
    """
    daily_return = F.col("daily_return")
    terms = {
        "count": daily_return.isNotNull().cast("int"),
        "sum": daily_return,
        "squares": daily_return * daily_return,
    }
    block_window = Window.partitionBy("ticker", "block")
    suffix_window = block_window.orderBy(F.desc("date_idx")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("date_idx").rowsBetween(
        Window.unboundedPreceding, -1
    )
    series_window = Window.partitionBy("ticker").orderBy("block", "date_idx")
    rolling_sums = {
        name: F.lag(f"tail_{name}", lookback).over(series_window)
        + F.coalesce(F.sum(term).over(prefix_window), F.lit(0))
        for name, term in terms.items()
    }
    count, total, sum_sq = (F.col(name) for name in terms)
    closes, calendar = get_closes_and_calendar(bars)
    return (
        forward_filled_returns(
            repartition_by_size(
                closes, _FILLED_BAR_BYTES_PER_TASK, "ticker", source=bars
            ),
            calendar,
        )
        .withColumn("block", F.floor(F.col("date_idx") / lookback))
        .withColumns(
            {
                f"tail_{name}": F.sum(term).over(suffix_window)
                for name, term in terms.items()
            }
        )
        .withColumns(rolling_sums)
        .filter(count == F.least(F.lit(lookback), F.col("date_idx") - 1))
        .select(
            "trade_date",
            "ticker",
            count.cast("int").alias("observations"),
            (total / count).alias("mean_return"),
            F.try_divide(
                F.greatest(sum_sq - total * total / count, F.lit(0.0)), count - 1
            ).alias("return_variance"),
        )
    )


def get_recent_returns(bars: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Return each ticker's `returns` array for the last `lookback` calendar dates, unless incomplete or constant."""
    closes, calendar = get_closes_and_calendar(bars)
    recent = forward_filled_returns(closes, calendar).filter(
        F.col("date_idx") >= calendar.count() - lookback
    )
    return (
        pack_series(recent.filter("daily_return IS NOT NULL"), ["daily_return"])
        .select("ticker", F.col("daily_return").alias("returns"))
        .filter(
            (F.size("returns") == lookback)
            & (F.array_min("returns") < F.array_max("returns"))
        )
    )


def compute_rolling_covariances(
    bars: DataFrame,
    members: DataFrame,
    lookback: int = LOOKBACK,
    tile_tickers: int = 64,
) -> DataFrame:
    """Compute the upper triangle of each watchlist's return covariance matrix for each date in its calendar.

    Large watchlists are split into tiles of about `tile_tickers` tickers. Each task computes the matrix
    block for one pair of tiles, so no task holds more than two tiles in memory.
    """
    series, _ = pack_universe_series(bars, members)
    num_tiles = F.ceil(F.col("tickers") / tile_tickers)
    group_keys = ["universe", "low_tile", "high_tile"]

    def compute_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        watchlist_id, low_tile, high_tile = (value.as_py() for value in key)
        rows = pa.concat_batches(list(batches)).sort_by("ticker")
        dates = rows["calendar"][0].values
        tile_ids = rows["tile"].to_numpy()
        returns, entry_positions = build_return_matrix(rows, dates, lookback)
        for begin, end in iter_stable_spans(
            entry_positions, entry_positions.min(), len(dates), lookback
        ):
            eligible_idx = np.flatnonzero(entry_positions <= begin)
            pair_mask = (low_tile == high_tile) | (
                tile_ids[eligible_idx, None] != tile_ids[eligible_idx]
            )
            idx_a, idx_b = np.nonzero(np.triu(pair_mask))
            history, _ = build_centred_windows(
                returns[eligible_idx, begin - lookback : end], begin, lookback
            )
            covariances = (history @ history.transpose(0, 2, 1))[:, idx_a, idx_b] / (
                history.shape[2] - 1
            )
            yield pa.record_batch(
                {
                    "watchlist_id": np.full(covariances.size, watchlist_id),
                    "trade_date": dates.take(
                        np.repeat(np.arange(begin, end), len(idx_a))
                    ),
                    "ticker_a": rows["ticker"].take(
                        np.tile(eligible_idx[idx_a], end - begin)
                    ),
                    "ticker_b": rows["ticker"].take(
                        np.tile(eligible_idx[idx_b], end - begin)
                    ),
                    "covariance": covariances.ravel(),
                }
            )

    return (
        series.withColumn("tile", F.pmod(F.xxhash64("ticker"), num_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other_tile"),
                "high_tile": F.greatest("tile", "other_tile"),
            }
        )
        .repartition(get_cpu_bound_partition_count(bars.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(compute_block, _COVARIANCE_SCHEMA)
    )
