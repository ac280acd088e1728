"""Check the feature table and its downstream jobs against pandas."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelcast.operators.distributions import (
    correlation_matrix,
    distribution_drift,
    exact_quantiles,
)
from panelcast.sources.csv_files import read_csv
from tests.brute_force import compute_features


def finite_features(data_dir: str) -> pd.DataFrame:
    return compute_features(data_dir).replace(-inf, nan)


def test_correlation_is_null_for_constant_or_missing_values(spark):
    rows = [(1.0, 0.1, None), (2.0, 0.1, nan), (4.0, 0.1, inf), (nan, 7.0, 1.0)]
    df = spark.createDataFrame(rows * 5, "a double, b double, c double")
    actual = sorted(correlation_matrix(df, df.columns).collect())
    assert actual == [("a", "b", 15, None), ("a", "c", 0, None), ("b", "c", 5, None)]


def test_drift_is_null_for_empty_periods(spark):
    rows = [(0, 1.0, 2.0, nan), (1, 1.0, None, nan)]
    df = spark.createDataFrame(rows, "day int, same double, early double, no double")
    actual = sorted(
        distribution_drift(df, ["same", "early", "no"], F.col("day") > 0).collect()
    )
    assert actual == [
        ("early", 1, 0, 2.0, None, None),
        ("no", 0, 0, None, None, None),
        ("same", 1, 1, 1.0, 1.0, 0.0),
    ]


@pytest.mark.usefixtures("tiny_tasks")
def test_exact_quantiles_with_wide_range_narrow_range_and_ties(spark):
    rng = np.random.default_rng(3)
    levels = (0.0, 0.02, 0.5, 0.9, 1.0)
    pdf = pd.DataFrame(
        {
            "wide": rng.normal(size=999) * 10.0 ** rng.integers(-30, 300, 999),
            "narrow": 5 + 1e-9 * rng.normal(size=999),
            "tied": np.where(rng.random(999) < 0.6, 0.0, rng.integers(-2, 3, 999)),
        }
    )
    actual = exact_quantiles(spark.createDataFrame(pdf), list(pdf), levels).orderBy(
        "column_idx", "quantile_level"
    )
    np.testing.assert_allclose(
        actual.toPandas()["quantile"],
        np.quantile(pdf, levels, axis=0).T.ravel(),
        rtol=1e-12,
    )
