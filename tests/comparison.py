"""Helpers for running DuckDB queries on the input tables and comparing results regardless of row order."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.catalog import JOBS
from panelcast.sources.tables import SCHEMAS


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference query from its sibling `_sql` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(query).to_arrow_table()


def _to_arrow(table: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields,
        key=lambda field: pa.types.is_floating(field.type)
        and field.name != "quantile_level",
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, rtol: float, atol: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has lists of other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name, rtol, atol)
        return
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected.cast(actual.type))
    ]
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(*values, rtol=rtol, atol=atol, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def assert_same_rows(actual, expected, rtol: float = 1e-8, atol: float = 1e-9) -> None:
    """Assert that two Spark, pandas or Arrow tables have the same columns and rows, within tolerance and ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            name,
            rtol,
            atol,
        )
