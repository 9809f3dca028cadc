"""Replay a stored table in batches for an incremental job, as in a backfill."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from beatbook.sources.files import Folder
from beatbook.sources.scratch import create_scratch_folder


class RoundRobinBatches:
    """A table split round-robin into `count` batches, staged in a scratch folder.

    The split takes one scan and no shuffle. It also separates adjacent rows, so versions of a
    report arrive out of order and duplicates land in different batches, as they do in a live feed.
    """

    def __init__(self, rows: DataFrame, count: int) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = Folder(
            self._spark, create_scratch_folder(self._spark, "deliveries")
        )
        self.count = count
        self.inbox = f"{self._folder.path}/inbox"
        batched_df = rows.selectExpr(
            "*", f"monotonically_increasing_id() % {count} AS delivery"
        )
        batched_df.write.parquet(f"{self._folder.path}/waiting", partitionBy="delivery")
        Folder(self._spark, f"{self.inbox}/opened").create()

    def deliver(self, batch_id: int) -> bool:
        """Atomically move a batch into `inbox`. Return False if the batch is empty."""
        staging_path = f"waiting/delivery={batch_id}"
        if not self._folder.has(staging_path):
            return False
        self._folder.rename(staging_path, f"inbox/{batch_id}")
        return True

    def batches(self) -> Iterator[DataFrame]:
        """Deliver each non-empty batch in order and yield it as a DataFrame."""
        for batch_id in range(self.count):
            if self.deliver(batch_id):
                yield self._spark.read.schema(self._schema).parquet(
                    f"{self.inbox}/{batch_id}"
                )
