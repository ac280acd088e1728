"""Scalers that standardise closes and covariates for use as model inputs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import inverse_softplus, softplus
from panelcast.operators.calendar import unbounded_ticker_window
from panelcast.sources.tables import create_small_dataframe

TARGET_SCALER_COLUMNS = ("ticker", "target_center", "target_scale")
TARGET_SCALER_SCHEMA = "ticker string, target_center double, target_scale double"
COVARIATE_SCALER_SCHEMA = "covariate string, mean double, deviation double"


def _target_statistics() -> dict[str, Column]:
    close = F.col("close_price")
    return {
        "target_center": F.avg(inverse_softplus(close)),
        "target_scale": F.stddev(inverse_softplus(close)),
        "_lowest": F.min(close),
        "_highest": F.max(close),
    }


def _with_unit_scale_if_flat(df: DataFrame) -> DataFrame:
    # Detect constant closes by their range, since floating-point error can make their standard deviation non-zero.
    has_variance = (F.col("_lowest") < F.col("_highest")) & (F.col("target_scale") > 0)
    scale = F.when(has_variance, F.col("target_scale")).otherwise(1.0)
    return df.withColumn("target_scale", scale).drop("_lowest", "_highest")


def fit_target_scalers(bars: DataFrame) -> DataFrame:
    """Compute each ticker's mean and sample standard deviation of ln(e^close - 1); constant closes get scale 1."""
    statistics = [expr.alias(name) for name, expr in _target_statistics().items()]
    return _with_unit_scale_if_flat(bars.groupBy("ticker").agg(*statistics))


def with_scaled_close(bars: DataFrame, scalers: DataFrame | None = None) -> DataFrame:
    """Add the ticker's scaler columns and `scaled_close`, dropping tickers that have no scaler.

    If `scalers` is omitted, they are fitted on `bars` within the same shuffle.
    """
    if scalers is None:
        statistics = {
            name: expr.over(unbounded_ticker_window())
            for name, expr in _target_statistics().items()
        }
        bars_with_scalers = _with_unit_scale_if_flat(bars.withColumns(statistics))
    else:
        bars_with_scalers = bars.join(scalers, "ticker")
    centred = inverse_softplus(F.col("close_price")) - F.col("target_center")
    return bars_with_scalers.withColumn("scaled_close", centred / F.col("target_scale"))


def inverse_scale_price(scaled_close: Column) -> Column:
    """Convert a scaled close back to a price, which is always positive."""
    return softplus(scaled_close * F.col("target_scale") + F.col("target_center"))


def covariate_columns(
    panel: DataFrame, exclude: Sequence[str] = ("trade_date", "ticker", "close_price")
) -> list[str]:
    """Return the names of all columns except the keys and the target."""
    return [name for name in panel.columns if name not in exclude]


@dataclass(frozen=True)
class CovariateScaler:
    """Standardises covariates by their table-wide mean and population standard deviation (1 for constant columns)."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        def build_moments_expr(name: str) -> Column:
            has_variance = F.min(name) < F.max(name)
            constant_moments = F.array(F.coalesce(F.min(name), F.lit(0.0)), F.lit(1.0))
            return F.when(
                has_variance, F.array(F.avg(name), F.stddev_pop(name))
            ).otherwise(constant_moments)

        moments_row = (
            df.agg(*map(build_moments_expr, columns)).first() if columns else ()
        )
        return cls(
            {name: tuple(mean_std) for name, mean_std in zip(columns, moments_row)}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls(
            {row.covariate: (row["mean"], row.deviation) for row in table.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "covariate": list(self.moments),
            "mean": [mean for mean, _ in self.moments.values()],
            "deviation": [std for _, std in self.moments.values()],
        }
        return create_small_dataframe(spark, columns, COVARIATE_SCALER_SCHEMA)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each covariate with its standardised value."""
        return df.withColumns(
            {
                name: (F.col(name) - mean) / std
                for name, (mean, std) in self.moments.items()
            }
        )
