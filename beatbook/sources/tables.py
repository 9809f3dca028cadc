"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode
duplicates rows when a job is retried. These tables write each change to a new Parquet directory,
then commit a small version file listing the directories that make up the table:

    <table>/data/<folder>/part-*.parquet
    <table>/_versions/0000000002.json

A table supports one writer at a time. Files are never deleted, so concurrent readers are safe;
`superseded_folders` lists the directories that a retention job can remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.errors import LayoutError
from beatbook.operators.grouping import aggregate, union_all
from beatbook.operators.joins import salted_lookup_join
from beatbook.sources.files import VersionLog
from beatbook.sources.scratch import create_scratch_folder

Check = Callable[[DataFrame], None]

_NUM_RANGES = 16


class Table:
    """A versioned table that supports atomic overwrites and idempotent appends by load ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._versions = VersionLog(spark, f"{self.path}/_versions")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def create_if_absent(self, schema: StructType | str) -> Self:
        """Create an empty table if none exists, so that it can be read before the first write."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._versions.add(_empty_version(struct_type), after=None)
        return self

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        version = self._current()
        if version["partition_by"]:
            return union_all(
                self._scan(version, folder) for folder in version["folders"]
            )
        return self._scan(version, *version["folders"])

    def read_load(self, load: str) -> DataFrame:
        """Read the rows appended under the given load ID."""
        version = self._current()
        return self._scan(version, version["loads"][load])

    def folders(self) -> list[str]:
        """List the current version's Parquet directories, for consumers without this library."""
        return [self._location(folder) for folder in self._current()["folders"]]

    def superseded_folders(self) -> list[str]:
        """List the directories referenced only by previous versions.

        They can be deleted once their readers finish. Directories that no version references are
        excluded because they may belong to a write in progress.
        """
        *previous, current = map(
            _referenced_folders, self._versions.history() or [self._current()]
        )
        return sorted(map(self._location, set().union(*previous) - current))

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the written data.

        `check` validates the written data before the commit. If it raises, the table is unchanged.
        """
        previous_version = self._versions.latest()
        folder = self._write(rows, partition_by)
        version = {**_empty_version(rows.schema, partition_by), "folders": [folder]}
        written_df = self._scan(version, folder)
        if check:
            check(written_df)
        self._versions.add(version, after=previous_version)
        return written_df

    def append(self, rows: DataFrame, load: str | None = None) -> bool:
        """Append `rows` without rewriting existing data, creating the table if needed.

        A `load` ID makes retries idempotent: if it is already committed, nothing is computed or
        written and False is returned.
        """
        previous_version = self._versions.latest()
        version = previous_version or _empty_version(rows.schema)
        if load in version["loads"]:
            return False
        expected = StructType.fromJson(version["schema"]).simpleString()
        if rows.schema.simpleString() != expected:
            raise LayoutError(
                f"{self.path} holds {expected}, not {rows.schema.simpleString()}"
            )
        folder = self._write(rows, version["partition_by"])
        folders = [*version["folders"], folder]
        loads = {**version["loads"], load: folder} if load else version["loads"]
        self._versions.add(
            {**version, "folders": folders, "loads": loads}, after=previous_version
        )
        return True

    def compact(self) -> None:
        """Compact the table into one directory, preserving its rows and committed load IDs."""
        version = self._current()
        folder = self._write(self.read(), version["partition_by"])
        self._versions.add({**version, "folders": [folder]}, after=version)

    def _current(self) -> dict:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> str:
        folder = uuid.uuid4().hex
        rows.write.parquet(
            self._location(folder), partitionBy=list(partition_by) or None
        )
        return folder

    def _scan(self, version: dict, *folders: str) -> DataFrame:
        schema = StructType.fromJson(version["schema"]).toNullable()
        if not folders:
            return self.spark.range(0).filter("false").to(schema)
        df = self.spark.read.schema(schema).parquet(*map(self._location, folders))
        return df.to(schema) if version["partition_by"] else df


def _empty_version(schema: StructType, partition_by: Sequence[str] = ()) -> dict:
    metadata = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
    return {**metadata, "folders": [], "loads": {}}


def _referenced_folders(version: dict) -> set[str]:
    return {*version["folders"], *version["loads"].values()}


class AppendLog(Table):
    """An append-only table for unbounded micro-batches, whose write cost scales with batch size.

    Uses tiered compaction: the latest `merge_after` directories are merged whenever they contain
    the same number of batches. Directory count and write amplification therefore grow only
    logarithmically with the number of batches. Only recent load IDs are retained, since a stream
    never retries older ones. Rows are sorted by `sorted_by`, so that filters on that column skip
    most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sorted_by: str | None = None,
        merge_after: int = 6,
    ) -> None:
        super().__init__(spark, path)
        self.sorted_by = sorted_by
        self.merge_after = merge_after

    def append(self, rows: DataFrame, load: str | None = None) -> bool:
        """Append a batch and compact as needed. Return False if `load` was recently committed."""
        if self.sorted_by:
            rows = rows.sortWithinPartitions(self.sorted_by)
        appended = super().append(rows, load)
        while self._merge_newest():
            continue
        return appended

    def read(self) -> DataFrame:
        """Read the current rows. Later commits do not affect the returned DataFrame."""
        version = self._current()
        return self._combine(version, version["folders"])

    def read_near(self, rows: DataFrame, margin: int = 0) -> DataFrame:
        """Read records whose integer `sorted_by` value is within `margin` of a value in `rows`.

        The values are covered by a few range predicates that the scan uses for data skipping, so
        the result may include additional records.
        """
        column, version = self.sorted_by, self._current()
        values_df = (
            rows.select(column)
            .dropna()
            .distinct()
            .repartitionByRange(_NUM_RANGES, column)
        )
        ranges = aggregate(
            values_df.selectExpr(column, "spark_partition_id() AS task"),
            ["task"],
            f"min({column})",
            f"max({column})",
        ).collect()
        predicates = [
            f"{column} BETWEEN {low - margin} AND {high + margin}"
            for _, low, high in ranges
        ]
        return self._combine(
            version, version["folders"], " OR ".join(predicates) or "false"
        )

    def _combine(
        self, version: dict, folders: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        return self._scan(version, *folders).filter(predicate)

    def _merge_newest(self) -> bool:
        version = self._current()
        folders = version["folders"]
        folder_levels = version.get("merges", {})
        older = folders[: -self.merge_after]
        candidates = folders[-self.merge_after :]
        levels = {folder_levels.get(folder, 0) for folder in candidates}
        if len(candidates) < self.merge_after or len(levels) > 1:
            return False
        merged_df = self._combine(version, candidates)
        folder = self._write(
            merged_df.orderBy(self.sorted_by) if self.sorted_by else merged_df, ()
        )
        changes = {
            "folders": [*older, folder],
            "merges": {name: folder_levels.get(name, 0) for name in older}
            | {folder: levels.pop() + 1},
            "loads": dict(list(version["loads"].items())[-self.merge_after :]),
        }
        self._versions.add(version | changes, after=version)
        return True


class KeyedTable(AppendLog):
    """A merge-on-read table in which upserted rows replace all existing rows with the same key.

    An upsert writes only the changed rows, which are merged with the base data at read time.
    `sorted_by` must be part of the key.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], **kwargs
    ) -> None:
        super().__init__(spark, path, **kwargs)
        self.key = list(key)

    def upsert(self, rows: DataFrame, load: str | None = None) -> bool:
        """Upsert `rows` by key. Return False if `load` was recently committed."""
        return self.append(rows, load)

    def _combine(
        self, version: dict, folders: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        if len(folders) < 2:
            return super()._combine(version, folders, predicate)
        base_df, *upsert_dfs = (
            self._scan(version, folder).filter(predicate) for folder in folders
        )
        changes_df = union_all(
            df.selectExpr("*", f"{index} AS _upsert")
            for index, df in enumerate(upsert_dfs)
        )
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _upsert DESC) AS _age"
        latest_df = (
            changes_df.selectExpr("*", rank_expr)
            .filter("_age = 1")
            .drop("_upsert", "_age")
        )
        unchanged_df = salted_lookup_join(
            base_df, changes_df.select(self.key), self.key, how="left_anti"
        )
        return unchanged_df.union(latest_df)


def create_scratch_table(spark: SparkSession, name: str) -> Table:
    """Create a table in the shared scratch directory, for runs without an output path."""
    return Table(spark, create_scratch_folder(spark, name))
