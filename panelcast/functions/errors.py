"""Column expressions for forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.defaults import PREDICTION_COLUMNS


def absolute_error(prediction: Column, actual: Column) -> Column:
    return F.abs(prediction - actual)


def percentage_error(prediction: Column, actual: Column) -> Column:
    """Return the signed error as a percentage of `actual`, or null if `actual` is zero."""
    return F.try_divide(100 * (prediction - actual), actual)


def absolute_percentage_error(prediction: Column, actual: Column) -> Column:
    return F.abs(percentage_error(prediction, actual))


def pinball_loss(prediction: Column, actual: Column, level: Column | float) -> Column:
    """Return the quantile loss, which is minimized in expectation by predicting the `level` quantile of `actual`."""
    residual = actual - prediction
    return F.greatest(level * residual, (level - 1) * residual)


def predicted_trend() -> Column:
    """Return a forecast's last predicted close minus its first, in price units."""
    return F.col(PREDICTION_COLUMNS[-1]) - F.col(PREDICTION_COLUMNS[0])
