"""Packed series: one row per ticker with its bars as arrays, for tasks that need linear algebra.

Overlapping samples and lookback windows would duplicate each bar dozens or hundreds of times. A packed
series is shuffled and serialised to Arrow only once, and each task builds its sliding windows locally.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.defaults import CONTEXT_LENGTH, HORIZON
from panelcast.functions.timestamps import date_literal
from panelcast.operators.calendar import ticker_window, unbounded_ticker_window
from panelcast.session import limit_arrow_batches

# Small enough for a chunk's matrices to fit in the CPU cache.
SAMPLES_PER_CHUNK = 1024
# Each row holds a whole series, so Spark's per-batch row limit does not bound the batch size in bytes.
_BATCH_BYTES = 2 << 20


def pack_series(
    bars: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("ticker",),
    order: str = "trade_date",
) -> DataFrame:
    """Group by `keys` and collect `order` and each of `columns` into arrays sorted by `order`."""
    limit_arrow_batches(bars.sparkSession, _BATCH_BYTES)
    packed = bars.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(order, *columns))).alias("_bars")
    )
    return packed.select(
        *keys, *[F.col("_bars")[name].alias(name) for name in (order, *columns)]
    )


def pack_for_samples(
    bars: DataFrame, columns: Sequence[str], keys: Sequence[str], origin_from: date
) -> DataFrame:
    """Pack series, dropping bars too early for any sample from `origin_from` on; `skipped_bars` holds their count."""
    num_skipped = (
        F.count_if(F.col("trade_date") < date_literal(origin_from)).over(
            unbounded_ticker_window()
        )
        - CONTEXT_LENGTH
    )
    helper_cols = {
        "skipped_bars": F.greatest(num_skipped, F.lit(0)),
        "_bar_no": F.row_number().over(ticker_window()),
    }
    return pack_series(
        bars.withColumns(helper_cols).filter("_bar_no > skipped_bars"),
        columns,
        [*keys, "skipped_bars"],
    )


def with_standardisation(
    series: DataFrame, moments: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Attach each column's mean and standard deviation so `SeriesBatch` standardises on read, avoiding a scaled copy."""
    return series.withColumns(
        {f"{name}_moments": F.lit(list(mean_std)) for name, mean_std in moments.items()}
    )


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert an array of two or more dimensions to an Arrow column of (nested) lists, with rows along axis 0."""
    column = pa.array(values.reshape(-1))
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def sum_arrays(
    df: DataFrame,
    terms_fn: Callable[[pa.RecordBatch], Iterable[Sequence[np.ndarray | float]]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Sum the arrays of the given `shapes` that `terms_fn` yields for each batch of `df`.

    Each task computes a partial sum and Spark aggregates those element-wise, so the size of the result
    collected to the driver depends only on `shapes`, not on the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = [np.zeros(shape) for shape in shapes]
        for batch in batches:
            for arrays in terms_fn(batch):
                for total, array in zip(partial_sums, arrays, strict=True):
                    total += array
        values = np.concatenate([total.ravel() for total in partial_sums])
        yield pa.record_batch(
            {"cell": np.arange(len(values), dtype=np.int32), "value": values}
        )

    sums_df = (
        df.mapInArrow(sum_partition, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    sums_table = sums_df.toArrow()
    end_offsets = np.cumsum([np.prod(shape, dtype=int) for shape in shapes])
    flat_sums = np.zeros(end_offsets[-1])
    flat_sums[sums_table["cell"].to_numpy()] = sums_table["value"].to_numpy()
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_sums, end_offsets[:-1]), shapes)
    ]


@dataclass(frozen=True)
class Period:
    """A half-open date range that filters samples by forecast origin."""

    origin_from: date = date.min
    origin_before: date = date.max

    def holds(self, origin_dates: np.ndarray) -> np.ndarray:
        return (origin_dates >= np.datetime64(self.origin_from)) & (
            origin_dates < np.datetime64(self.origin_before)
        )


ALL_SAMPLES = Period()


class SeriesBatch:
    """An Arrow batch of packed series, read as flat NumPy arrays with one element per bar."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.lengths = batch["close_price"].value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.row = np.repeat(np.arange(batch.num_rows), self.lengths)
        self.time_idx = np.arange(len(self.row)) - self.starts[self.row]
        self._columns: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a column with one value per bar; series-level scalars are repeated for each bar."""
        if name not in self._columns:
            column = self.batch[name]
            per_bar = (
                column.flatten()
                if pa.types.is_list(column.type)
                else column.take(self.row)
            )
            values = per_bar.to_numpy(zero_copy_only=False)
            if f"{name}_moments" in self.batch.column_names:
                mean, std = self.batch[f"{name}_moments"][0].as_py()
                values = (values - mean) / std
            self._columns[name] = values
        return self._columns[name]

    def origins(self, period: Period = ALL_SAMPLES) -> np.ndarray:
        """Return the flat indices of the forecast origins of all complete samples in `period`."""
        complete_idx = np.flatnonzero(
            (self.time_idx >= CONTEXT_LENGTH)
            & (self.time_idx + HORIZON <= self.lengths[self.row])
        )
        return complete_idx[period.holds(self["trade_date"][complete_idx])]

    def samples(
        self, period: Period = ALL_SAMPLES, chunk_size: int = SAMPLES_PER_CHUNK
    ) -> Iterator["Samples"]:
        return Samples(self, self.origins(period)).in_batches(chunk_size)

    def samples_by_series(self, period: Period = ALL_SAMPLES) -> Iterator["Samples"]:
        """Yield samples grouped by series; the calendar length bounds the size of each group."""
        origins = self.origins(period)
        groups = np.split(origins, np.flatnonzero(np.diff(self.row[origins])) + 1)
        return (Samples(self, group) for group in groups if len(group))

    def next_samples(self) -> "Samples":
        """Return one sample per series with enough context, with its origin at the next, unobserved bar."""
        return Samples(
            self, (self.starts + self.lengths)[self.lengths >= CONTEXT_LENGTH]
        )


@dataclass(frozen=True)
class Samples:
    """A subset of a batch's samples. Every accessor returns one row per sample, with bars in chronological order."""

    series: SeriesBatch
    origins: np.ndarray
    # Cache of intermediate results computed from these samples, shared by models with the same structure.
    derived: dict = field(default_factory=dict, repr=False)

    def __len__(self) -> int:
        return len(self.origins)

    def in_batches(self, size: int) -> Iterator["Samples"]:
        return (
            Samples(self.series, self.origins[start : start + size])
            for start in range(0, len(self), size)
        )

    def window(self, name: str, start: int, stop: int) -> np.ndarray:
        """Return the values at offsets [`start`, `stop`) relative to each origin."""
        return np.lib.stride_tricks.sliding_window_view(
            self.series[name], stop - start
        )[self.origins + start]

    def known(self, name: str, num_bars: int = CONTEXT_LENGTH) -> np.ndarray:
        return self.window(name, -num_bars, 0)

    def ahead(self, name: str) -> np.ndarray:
        return self.window(name, 0, HORIZON)

    def last(self, name: str) -> np.ndarray:
        """Return the value at the last bar before each origin."""
        return self.series[name][self.origins - 1]

    def of_series(self, name: str) -> np.ndarray:
        """Return the value of a series-level vector column for each sample."""
        return to_matrix(self.series.batch[name])[self.series.row[self.origins - 1]]

    def tickers(self) -> pa.Array:
        return self.series.batch["ticker"].take(self.series.row[self.origins - 1])
