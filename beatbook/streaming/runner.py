"""Helpers to read file streams, run them with the available-now trigger, and replay tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from beatbook.feeds import Feed, to_ddl
from beatbook.parallel import run_in_parallel
from beatbook.sources.deliveries import RoundRobinBatches
from beatbook.sources.scratch import create_scratch_folder

# Writes a named micro-batch idempotently. Returns False, without reading the batch, if that name
# was already written, which happens when a job stops between its write and its checkpoint.
BatchWriter = Callable[[DataFrame, str], bool]
Tables = TypeVar("Tables")

# A backlog is processed in micro-batches of about this size, which bounds the input per task.
MAX_BATCH_BYTES = 16 * 2**30

_NUM_SALT_BUCKETS = 1024
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession, inbox: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream Parquet files from `inbox` and its subdirectories using an explicit schema.

    Files are read regardless of age. By default Spark skips those a week older than the newest.
    """
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=MAX_BATCH_BYTES,
            maxFileAge="36500d",
        )
        .parquet(inbox)
    )


def read_update_stream(spark: SparkSession, inbox: str, feed: Feed) -> DataFrame:
    """Read a feed's updates as a stream, including duplicate deliveries."""
    return read_inbox(spark, inbox, feed.update_columns)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by `keys`, retaining state indefinitely.

    Streaming deduplication does no partial aggregation before its shuffle, so a heavily duplicated
    key would overload one task. A first pass on salted keys reduces this skew.
    """
    salted_df = stream_df.selectExpr(
        "*", f"spark_partition_id() % {_NUM_SALT_BUCKETS} AS lane"
    )
    return (
        salted_df.dropDuplicates([*keys, "lane"])
        .drop("lane")
        .dropDuplicates(list(keys))
    )


def run_available_now(
    stream_df: DataFrame, folder: str, write_batch: BatchWriter, mode: str = "append"
) -> None:
    """Pass all available rows to `write_batch`, checkpointing in `folder`, then stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, f"batch-{batch_id}"):
            # Force evaluation: a retried batch commits its state only if it is recomputed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _temporary_conf(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    query.awaitTermination()


def replay(
    job: Callable[..., Tables], *input_dfs: DataFrame, num_batches: int = 3
) -> Tables:
    """Backfill a new scratch folder with `job(spark, *inboxes, folder)` and return its tables.

    The inputs are split into batches, and the job runs to completion after each is delivered.
    """
    spark = input_dfs[0].sparkSession
    folder = create_scratch_folder(spark, "stream")
    sources = run_in_parallel(
        spark, *(partial(RoundRobinBatches, df, num_batches) for df in input_dfs)
    )
    for batch_index in range(num_batches):
        for source in sources:
            source.deliver(batch_index)
        tables = job(spark, *(source.inbox for source in sources), folder)
    return tables


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps those it started with."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
