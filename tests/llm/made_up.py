"""Synthetic test data and shared helpers for the text and embedding tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 !? 34",
    "Größe ÉTÉ 中文 🙂\x00\x1f",
    "  padded\n\nlines \r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "shard",
    "digest",
    "token",
    "rest",
    "row",
    "original",
    "leaf",
    "ids",
    "_salt",
    "a.b",
)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    clash: bool = True,
) -> DataFrame:
    """Build a multi-partition DataFrame from the rows, adding `CONFLICTING_COLUMNS` if `clash` is set."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if clash]
    return (
        spark.createDataFrame(table, struct_type)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def random_words(count: int, seed: int, vocab_size: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
