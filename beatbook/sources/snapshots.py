"""Resumable runs that stage datasets and publish them atomically as a snapshot.

    <root>/runs/<run>/<stage>/attempt-<n>/    Parquet output of one stage attempt
    <root>/runs/<run>/record/                 event log, one file per stage start or finish
    <root>/published/0000000003.json          the highest version points to the current snapshot

Publishing creates a single file, so readers see all of a run's datasets or none. Files are never
modified or deleted. Concurrent attempts of the same run are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.sources.files import Folder, VersionLog
from beatbook.sources.tables import Check

# Every run's output is retained, so use a codec that compresses better than Spark's default.
COMPRESSION = "zstd"


def _read_stage(spark: SparkSession, root: str, metadata: dict) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    return spark.read.schema(schema).parquet(f"{root}/{metadata['folder']}")


@dataclass(frozen=True)
class Snapshot:
    """The immutable output of a published run. It stays readable after later runs are published."""

    spark: SparkSession
    root: str
    run: str
    datasets: Mapping[str, dict]

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset from the snapshot."""
        return _read_stage(self.spark, self.root, self.datasets[dataset])

    def folder(self, dataset: str) -> str:
        """Return a dataset's Parquet directory, for consumers that do not use this library."""
        return f"{self.root}/{self.datasets[dataset]['folder']}"

    def create_views(self, database: str) -> None:
        """Create or replace a view `<database>.<dataset>` in the session catalog for each table.

        This gives SQL and BI tools stable names across snapshots. Views are replaced one at a
        time, so readers that need all datasets from the same run should use `get_latest_snapshot`.
        """
        tables = (
            name for name, metadata in self.datasets.items() if "schema" in metadata
        )
        create_parquet_views(
            self.spark, database, {name: self.folder(name) for name in tables}
        )


def create_parquet_views(
    spark: SparkSession, database: str, paths: Mapping[str, str]
) -> None:
    """Create or replace a catalog view `<database>.<name>` over each named Parquet directory."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, path in paths.items():
        quoted_path = _quote_identifier(Folder(spark, path).qualified_path())
        view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{quoted_path}"
        )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def get_latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    """Return the latest published snapshot, or None if none exists. The entry point for readers."""
    version = VersionLog(spark, f"{root}/published").latest()
    return (
        Snapshot(spark, str(root), version["run"], version["datasets"])
        if version
        else None
    )


def new_run_name() -> str:
    """Generate a unique run name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class Run:
    """A single attempt of a run. Reusing a `name` resumes that run from its event log.

    `inputs` is a fingerprint of the stages' inputs. Stages that a previous attempt built from
    different inputs are rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        inputs: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.name = name or new_run_name()
        self._record = Folder(spark, f"{root}/runs/{self.name}/record")
        self._earlier = [
            self._record.read_json(file_name) for file_name in self._record.names()
        ]
        self.attempt = 1 + max((event["attempt"] for event in self._earlier), default=0)
        self._finished: dict[str, dict] = {}
        self.continue_with(inputs)

    def continue_with(self, inputs: str | None) -> None:
        """Set the input fingerprint for remaining stages and reuse finished stages that match."""
        self.inputs = inputs
        reusable_stages = {
            event["stage"]: event
            for event in self._earlier
            if event["event"] == "finished" and event.get("inputs") == inputs
        }
        self._finished = reusable_stages | self._finished

    def has_finished(self, *stages: str) -> bool:
        """Return whether all of the given stages have finished."""
        return all(stage in self._finished for stage in stages)

    def stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        check: Check | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Return a stage's stored output, building it unless an attempt has already finished it.

        A stage is finished once its output is written and passes `check`. Partial output from an
        interrupted attempt is not referenced by the event log and is never read.
        """
        if name not in self._finished:
            self._note(name, "started")
            df = build_fn()
            metadata = {
                "folder": self._folder_of(name),
                "schema": df.schema.jsonValue(),
            }
            path = f"{self.root}/{metadata['folder']}"
            df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
            if check:
                check(_read_stage(self.spark, self.root, metadata))
            self._finished[name] = self._note(name, "finished", **metadata)
        return self.read(name)

    def save(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Save an artifact stage, such as a model, via `write_fn(path)` unless already finished."""
        if name not in self._finished:
            self._note(name, "started")
            write_fn(f"{self.root}/{self._folder_of(name)}")
            self._finished[name] = self._note(
                name, "finished", folder=self._folder_of(name)
            )

    def read(self, stage: str) -> DataFrame:
        """Read the output of a finished stage, whether or not it has been published."""
        return _read_stage(self.spark, self.root, self._finished[stage])

    def publish(self, stages: Iterable[str]) -> Snapshot:
        """Atomically publish the given finished stages as the latest snapshot."""
        datasets = {stage: self._finished[stage] for stage in stages}
        version_log = VersionLog(self.spark, f"{self.root}/published")
        version_log.add(
            {"run": self.name, "datasets": datasets}, after=version_log.latest()
        )
        return Snapshot(self.spark, self.root, self.name, datasets)

    def history(self) -> DataFrame:
        """Return the run's event log: `stage`, `attempt` and `event` ('started' or 'finished')."""
        schema = "stage string, attempt int, event string"
        return self.spark.read.schema(schema).json(self._record.path)

    def _folder_of(self, stage: str) -> str:
        return f"runs/{self.name}/{stage}/attempt-{self.attempt}"

    def _note(self, stage: str, event: str, **details: object) -> dict:
        entry = {
            "stage": stage,
            "attempt": self.attempt,
            "event": event,
            "inputs": self.inputs,
        }
        entry |= details
        self._record.write_json(f"{stage}.{self.attempt}.{event}.json", entry)
        return entry
