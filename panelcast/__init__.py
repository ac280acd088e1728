"""Features, quantile forecasts and forecast evaluation for panels of daily prices, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
