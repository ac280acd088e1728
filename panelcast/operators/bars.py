"""Validate and deduplicate raw, overlapping downloads into bars: one valid row per ticker and session.

A ticker or session can have arbitrarily many raw rows, so they are only combined through partial
aggregation. After deduplication a ticker has at most one row per calendar day, which is the bound that
makes per-ticker windows and arrays safe throughout the library.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import is_positive
from panelcast.functions.timestamps import date_literal
from panelcast.operators.ranking import with_lag
from panelcast.operators.skew import (
    BAR_BYTES_PER_TASK,
    repartition_by_size,
    salted_join,
)

BAR_KEY = ("ticker", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
_REQUIRED_PRICE_COLUMNS = ("high_price", "low_price", "close_price")


def is_valid_bar() -> Column:
    """Return whether a row's high, low and close are all finite and positive. The result is never null."""
    high, low, close = (is_positive(F.col(name)) for name in _REQUIRED_PRICE_COLUMNS)
    return high & low & close


def unusable_rows(df: DataFrame) -> DataFrame:
    """Return the invalid rows, with a `reason` listing the price columns that failed validation."""
    invalid_columns = F.concat_ws(
        ", ",
        *[F.when(~is_positive(F.col(name)), name) for name in _REQUIRED_PRICE_COLUMNS],
    )
    return df.filter(~is_valid_bar()).withColumn(
        "reason", F.concat(F.lit("not finite and positive: "), invalid_columns)
    )


def filter_history(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to `tickers` and start <= trade_date < end. None disables the corresponding filter."""
    if start is not None:
        df = df.filter(F.col("trade_date") >= date_literal(start))
    if end is not None:
        df = df.filter(F.col("trade_date") < date_literal(end))
    if tickers is not None:
        df = df.filter(F.col("ticker").isin(list(tickers)))
    return df


def newest_bars(df: DataFrame, sequence_col: str = "bar_id") -> DataFrame:
    """Deduplicate by ticker and session, keeping the valid row with the highest `sequence_col`."""
    # One `max_by` per column keeps this a hash aggregate; a single struct would force a sort.
    latest_values = [
        F.max_by(name, sequence_col).alias(name)
        for name in df.columns
        if name not in BAR_KEY
    ]
    return df.filter(is_valid_bar()).groupBy(*BAR_KEY).agg(*latest_values)


def compact_bars(raw: DataFrame) -> DataFrame:
    """Deduplicate like `newest_bars` and add `versions`, the session's raw row count including invalid rows."""
    value_columns = ("bar_id", *OHLCV_COLUMNS, "dividends", "stock_splits")
    return (
        raw.withColumn("_usable_id", F.when(is_valid_bar(), F.col("bar_id")))
        .groupBy(*BAR_KEY)
        .agg(
            *[F.max_by(name, "_usable_id").alias(name) for name in value_columns],
            F.count("*").alias("versions"),
        )
        .filter("bar_id IS NOT NULL")
    )


def upsert_bars(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing`. Both must be unique by ticker and session.

    Uses a single shuffle by ticker, which downstream per-ticker windows reuse.
    """
    flagged_updates = updates.select(*existing.columns, F.lit(True).alias("_is_update"))
    combined = existing.withColumn("_is_update", F.lit(False)).unionByName(
        flagged_updates
    )
    next_date = F.lead("trade_date").over(
        Window.partitionBy("ticker").orderBy("trade_date", "_is_update")
    )
    return (
        repartition_by_size(combined, BAR_BYTES_PER_TASK, "ticker")
        .withColumn("_is_replaced", next_date == F.col("trade_date"))
        .filter("_is_replaced IS NOT TRUE")
        .select(*existing.columns)
    )


def require_session(bars: DataFrame, session_date: date) -> DataFrame:
    """Return `bars` unchanged, raising ValueError if there is no bar on `session_date`."""
    if bars.filter(F.col("trade_date") == date_literal(session_date)).isEmpty():
        raise ValueError(
            f"No bar is dated {session_date.isoformat()}: the cutoff must be a trading session in the data"
        )
    return bars


def summarize_bar_quality(raw: DataFrame) -> DataFrame:
    """Count each ticker's duplicated and fully invalid sessions and its invalid, inconsistent and incomplete rows."""
    is_valid = is_valid_bar()
    is_consistent = F.col("close_price").between(
        F.col("low_price"), F.col("high_price")
    )
    is_complete = (
        is_positive(F.col("open_price"))
        & F.col("volume").isNotNull()
        & (F.col("volume") >= 0)
    )
    session_counts = raw.groupBy(*BAR_KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(~is_valid).alias("unusable"),
        F.count_if(is_valid & ~is_consistent).alias("inconsistent"),
        F.count_if(is_valid & ~is_complete).alias("incomplete"),
    )
    return session_counts.groupBy("ticker").agg(
        F.sum("rows").alias("raw_rows"),
        F.count("*").alias("sessions"),
        F.count_if(F.col("rows") > 1).alias("repeated_sessions"),
        F.count_if(F.col("rows") == F.col("unusable")).alias("lost_sessions"),
        F.sum("unusable").alias("unusable_rows"),
        F.sum("inconsistent").alias("inconsistent_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
    )


def find_close_revisions(raw: DataFrame) -> DataFrame:
    """Return the sessions whose close differs between valid versions, with the change count and last change time."""
    versions = raw.filter(is_valid_bar()).select(
        *BAR_KEY, "bar_id", "close_price", "fetched_at"
    )
    revised_keys = (
        versions.groupBy(*BAR_KEY)
        .agg((F.min("close_price") < F.max("close_price")).alias("is_revised"))
        .filter("is_revised")
    )
    revised_versions = salted_join(
        versions, revised_keys, BAR_KEY, "left_semi", spread_by=["bar_id"]
    )
    is_changed = F.col("close_price") != F.col("previous_close")
    return (
        with_lag(revised_versions, BAR_KEY, "bar_id", "close_price", "previous_close")
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.count_if(is_changed).alias("changes"),
            F.min_by("close_price", "bar_id").alias("first_close"),
            F.max_by("close_price", "bar_id").alias("last_close"),
            F.max_by("fetched_at", F.when(is_changed, F.col("bar_id"))).alias(
                "last_changed_at"
            ),
        )
    )
