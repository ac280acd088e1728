"""The corpus queries that SQL can restate give its rows on the sample tables."""

import duckdb
import pytest

from panelcast.llm import queries, queries_sql
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query", ["search_embeddings", "deduplicate_passages", "group_similar_documents"]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, query.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, query)(spark, medium_dir), expected)
