"""Read corpus tables, locate vocabulary files and assign documents to holdout folds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, such as `documents`, `labels` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a file path in `folder` (default `$TOKENIZER_DIR`). It must exist on executors too."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_in_fold(fold: int, folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `folds` is `fold`; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
