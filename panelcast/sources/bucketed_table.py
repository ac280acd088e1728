"""A bucketed Parquet table, so that operations on the bucket key need no shuffle.

Spark supports bucketing only for catalog tables, so the files are registered in the session catalog under a
temporary name while they are written or read. The table is external, so dropping it leaves the files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.folders import (
    prepare_output_path,
    qualify_path,
    read_text,
    join_path,
    write_text,
)
from panelcast.sources.tables import parquet_writer

_BUCKET_COUNT_MARKER = "_BUCKETS"


@dataclass(frozen=True)
class BucketedTable:
    """The table `name` in `folder`, partitioned by the `partition` column and bucketed by the `key` column."""

    spark: SparkSession
    folder: str
    name: str
    schema: str
    key: str
    partition: str

    @property
    def path(self) -> str:
        # The catalog would resolve a relative path against the warehouse directory.
        return qualify_path(self.spark, join_path(self.folder, self.name))

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"panelcast_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def write(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the table. If `df` has `num_buckets` partitions hashed by the key, each task writes one bucket."""
        prepare_output_path(self.spark, self.folder, self.name)
        with self._catalog_name() as table_name:
            writer = parquet_writer(df).bucketBy(num_buckets, self.key)
            writer.saveAsTable(
                table_name, "parquet", "overwrite", [self.partition], path=self.path
            )
        write_text(
            self.spark, join_path(self.path, _BUCKET_COUNT_MARKER), str(num_buckets)
        )

    def read(self) -> DataFrame:
        """Read the table as plain Parquet files, ignoring the bucketing."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    @contextmanager
    def by_bucket(self) -> Iterator[DataFrame]:
        """Yield a bucketed scan with one task per bucket. The DataFrame is valid only inside the `with` block."""
        num_buckets = int(
            read_text(self.spark, join_path(self.path, _BUCKET_COUNT_MARKER))
        )
        layout = f"PARTITIONED BY ({self.partition}) CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS"
        with self._catalog_name() as table_name:
            ddl = f"CREATE TABLE {table_name} ({self.schema}) USING parquet {layout}"
            self.spark.sql(ddl + " LOCATION {path}", path=self.path)
            self.spark.catalog.recoverPartitions(table_name)
            yield self.spark.table(table_name)
