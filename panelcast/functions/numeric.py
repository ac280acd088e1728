"""Column expressions for doubles that may be null, NaN or infinite.

Spark orders NaN above infinity, so `x < inf` excludes both.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(x: Column | str) -> Column:
    """Return whether `x` is neither NaN nor infinite; null for null input."""
    return F.abs(x) < math.inf


def is_positive(x: Column) -> Column:
    """Return whether `x` is finite and positive; false for null input. Supports Parquet predicate pushdown."""
    return x.isNotNull() & (x > 0) & (x < math.inf)


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)


def finite_or_zero(x: Column) -> Column:
    return F.when(is_finite(x), x).otherwise(0.0)


def is_missing(x: Column) -> Column:
    """Return whether `x` is null, NaN or positive infinity. Negative infinity is not treated as missing."""
    return x.isNull() | (x >= math.inf)


def row_sum(values: Sequence[Column]) -> Column:
    return reduce(add, values)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null `values`, or null if all are null."""
    total = row_sum([F.coalesce(value, F.lit(0.0)) for value in values])
    return F.try_divide(
        total, row_sum([value.isNotNull().cast("int") for value in values])
    )


def to_scaled_units(x: Column, decimals: int) -> Column:
    """Scale `x` by 10^`decimals` and round to a whole number, so that comparisons ignore floating-point error."""
    return F.rint(x * 10.0**decimals) + 0.0


def round_significant_digits(x: Column) -> Column:
    """Round `x` to 12 significant digits, so that sums compare equal regardless of Spark's summation order."""
    return F.when(is_finite(x), F.format_string("%.11e", x).cast("double")).otherwise(x)


def softplus(x: Column) -> Column:
    """Compute ln(1 + e^x) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def inverse_softplus(x: Column) -> Column:
    """Compute ln(e^x - 1) for positive `x` without overflow."""
    return x + F.log(-F.expm1(-x))
