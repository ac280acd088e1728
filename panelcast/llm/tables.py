"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import read_parquet, get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(
        spark, get_table_path(data_dir, table_name), SCHEMAS[table_name]
    )
