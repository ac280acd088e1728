"""A Parquet table with one row per key that can be replaced or upserted atomically."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.folders import (
    is_complete,
    list_names,
    mark_done,
    read_text,
    join_path,
    write_text,
)

_VERSION_NAME = re.compile(r"version=(\d+)-(full|changes)")
_LISTING = "_LIVE.json"

# Maps each partition folder name ("" if the table is unpartitioned) to the versions holding its rows, oldest first.
PartitionListing = dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table of versioned folders, each holding full partitions or a change set.

    A version is visible only once it is marked complete and is immutable afterwards, so an interrupted
    write leaves the previous state readable. An upsert writes only the changed rows. A partition that
    accumulates `max_change_sets` change sets is compacted into a new version; the others are not rewritten.

    Rows are deduplicated on `keys` (never null): the row with the highest `newest_by` values is kept,
    with ties going to the latest write. Upserts are therefore idempotent. `partition_by` names
    an integer column derived from the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    partition_by: str | None = None
    max_change_sets: int = 32

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, scan only those partitions."""
        listing = self._listing()
        if partitions is not None:
            selected_parts = {f"{self.partition_by}={value}" for value in partitions}
            listing = {
                part: versions
                for part, versions in listing.items()
                if part in selected_parts
            }
        return self._merged(listing)

    def partitions_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage."""
        return self._write(df, "full", {})

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the written rows, read back from storage."""
        written_df = self._write(self._gathered(df), "changes", self._listing())
        listing = self._listing()
        if to_compact := {
            part: versions
            for part, versions in listing.items()
            if len(versions) > self.max_change_sets
        }:
            retained = {
                part: versions
                for part, versions in listing.items()
                if part not in to_compact
            }
            self._write(self._gathered(self._merged(to_compact)), "full", retained)
        return written_df

    def superseded_folders(self) -> list[str]:
        """Return the version folders that the table no longer references, for a retention job to delete."""
        latest = self._latest() or ""
        referenced = {
            name for versions in self._listing().values() for name in versions
        }
        return [
            join_path(self.path, name)
            for name in self._versions()
            if name < latest and name not in referenced
        ]

    def _versions(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.path)
            if _VERSION_NAME.fullmatch(name)
        ]

    def _latest(self) -> str | None:
        committed = (
            name
            for name in reversed(self._versions())
            if is_complete(self.spark, join_path(self.path, name))
        )
        return next(committed, None)

    def _listing(self) -> PartitionListing:
        latest = self._latest()
        return (
            json.loads(read_text(self.spark, join_path(self.path, latest, _LISTING)))
            if latest
            else {}
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _scan(self, folders: Sequence[tuple[str, str]]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version string")
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(
            *[join_path(self.path, *folder) for folder in folders]
        )

    def _merged(self, listing: PartitionListing) -> DataFrame:
        base_df = self._scan(
            [(versions[0], part) for part, versions in listing.items()]
        )
        if not (
            change_folders := [
                (name, part)
                for part, versions in listing.items()
                for name in versions[1:]
            ]
        ):
            return base_df.drop("version")
        keys = list(self.keys)
        columns = base_df.drop("version").columns
        candidates_df = changes_df = self._scan(change_folders)
        if self.newest_by:
            candidates_df = changes_df.unionByName(
                base_df.join(changes_df, keys, "left_semi")
            )
        values = F.struct(*[name for name in columns if name not in keys])
        latest_df = candidates_df.groupBy(*keys).agg(
            F.max_by(values, F.struct(*self.newest_by, "version")).alias("row")
        )
        unchanged_df = base_df.join(changes_df, keys, "left_anti").select(*columns)
        return unchanged_df.unionByName(latest_df.select(*keys, "row.*"))

    def _write(
        self, df: DataFrame, kind: str, base_listing: PartitionListing
    ) -> DataFrame:
        next_version = (
            max(
                (int(_VERSION_NAME.fullmatch(name)[1]) for name in self._versions()),
                default=0,
            )
            + 1
        )
        name = f"version={next_version:010d}-{kind}"
        folder = join_path(self.path, name)
        df.write.parquet(folder, partitionBy=self.partition_by)
        parts = (
            [part for part in list_names(self.spark, folder) if "=" in part]
            if self.partition_by
            else [""]
        )
        listing = base_listing | {
            part: [*base_listing.get(part, ()), name] for part in parts
        }
        write_text(self.spark, join_path(folder, _LISTING), json.dumps(listing))
        mark_done(self.spark, folder)
        return self._scan([(name, part) for part in parts]).drop("version")
