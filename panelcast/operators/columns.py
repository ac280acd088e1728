"""Column-cleaning helpers for panel data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import is_missing


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop `columns`, raising ValueError on unknown names, which `DataFrame.drop` would ignore."""
    unknown = [name for name in columns if name not in df.columns]
    if unknown:
        raise ValueError(f"No such columns: {', '.join(unknown)}")
    return df.drop(*columns)


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace null, NaN and positive infinity in `columns` with `value`. Negative infinity is left unchanged."""
    return df.withColumns(
        {
            name: F.when(is_missing(F.col(name)), value).otherwise(F.col(name))
            for name in columns
        }
    )
