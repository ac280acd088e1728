"""Tests for bucketed tables and the shuffles they avoid. All rows are synthetic."""

import os
import re
from panelcast.plans.end_to_end import forecast_and_rank
from panelcast.sources.bucketed_table import BucketedTable
from tests.comparison import assert_same_rows

SCHEMA = "ticker string, close_price double, trade_year int"


def test_write_overwrites_table_and_data_persists_without_catalog_entry(
    spark, tmp_path
):
    base_dir = os.path.relpath(tmp_path / "it's 100% odd")
    tables_before = spark.catalog.listTables()
    table = BucketedTable(spark, base_dir, "closes", SCHEMA, "ticker", "trade_year")
    table.write(spark.createDataFrame([("OLD", 1.0, 2020)], SCHEMA), 2)
    new_df = spark.createDataFrame(
        [(ticker, 2.0, year) for ticker in "ABCDE" for year in (2021, 2022)], SCHEMA
    )
    table.write(new_df, 3)
    with table.by_bucket() as bucketed_df:
        assert dict(bucketed_df.groupBy("ticker").count().collect()) == dict.fromkeys(
            "ABCDE", 2
        )
    assert spark.catalog.listTables() == tables_before
    assert_same_rows(table.read(), new_df)
