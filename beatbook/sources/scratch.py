"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from beatbook.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a fresh folder under `spark.checkpoint.dir`, which lasts until the application ends."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary_subfolder(
        f"beatbook-{purpose}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatbook-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in a scratch directory and return the materialized copy.

    This truncates the lineage and gives the planner accurate size statistics, so it can broadcast
    a small result in a join without first shuffling the other side.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, Row]:
    """Materialize `rows` and return the result with one row of aggregates computed over it."""
    # An `Observation` would avoid this extra scan, but in Spark 4.1 it leaves the session unable to
    # apply fitted Spark ML models.
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.selectExpr(*metric_exprs).first()


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that partition contents and row order are stable across reads."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for steps that materialize their output.

    Otherwise shuffle files accumulate on executor disks until the next garbage collection.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache `rows` for the duration of the block. Partitions are recomputed on executor loss."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
