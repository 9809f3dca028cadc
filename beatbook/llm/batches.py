"""Apply NumPy functions to text in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import gc
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.sources.files import Folder
from beatbook.sources.scratch import create_scratch_folder

# A worker's temporary arrays are roughly 50 times the size of the text being processed.
BLOCK_BYTES = 2**21
# Sending a batch to Python creates several in-memory copies, all of them off-heap.
_ARROW_BATCH_BYTES = 8_000_000
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


class _WorkerState:
    """State cached across tasks in a Python worker, which Spark also reuses for later jobs."""

    step: str | None = None
    loaded: dict[tuple, object] = {}


def kept_for_step(load: Callable) -> Callable:
    """Cache results like `functools.cache`, evicting them when the worker starts another step."""

    @wraps(load)
    def cached_load(*args: object) -> object:
        key = (load, *args)
        if key not in _WorkerState.loaded:
            _WorkerState.loaded[key] = load(*args)
        return _WorkerState.loaded[key]

    return cached_load


def _begin_task(step_id: str) -> None:
    if step_id != _WorkerState.step and _WorkerState.loaded:
        _WorkerState.loaded.clear()
        gc.collect()
        _release_unused_memory()
    _WorkerState.step = step_id


def _release_unused_memory() -> None:
    """Return freed memory to the OS, since Arrow and malloc cannot reuse each other's pools."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _init_step(spark: SparkSession) -> str:
    """Distribute the package, set the Arrow batch size limit if unset, and return a new step ID."""
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)
    return uuid.uuid4().hex


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    zip_name = f"{uuid.uuid4().hex}.zip"
    folder.write_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified_path()}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def sanitized_text_column() -> Column:
    """Return the `text` column, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def to_string_list(values: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert an Arrow string array to a NumPy array of UTF-8 `bytes`."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def add_text_columns(
    docs_df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    output_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `output_ddl`. `compute` maps a block of texts to one array per column.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    step_id = _init_step(docs_df.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _begin_task(step_id)
        for texts in batches:
            for block in blocks(pc.binary_length(texts), block_bytes):
                yield _to_record_batch(
                    compute(texts[block]), arrow_schema
                ).to_struct_array()
            _release_unused_memory()

    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    compute_udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = unique_column_name(docs_df, "result")
    return (
        docs_df.withColumn(result_col, compute_udf(sanitized_text_column()))
        .withColumns({name: col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_text_blocks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of `df` to any number of output rows. The `text` column must be non-null."""
    step_id = _init_step(df.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _begin_task(step_id)
        for batch in batches:
            for block in blocks(pc.binary_length(batch["text"]), block_bytes):
                yield _to_record_batch(compute(batch[block]), arrow_schema)
            _release_unused_memory()

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame, key: str, compute: Callable[[pa.Table], Sequence], output_ddl: str
) -> DataFrame:
    """Group `df` by `key` and apply `compute` to each group. The caller must bound group sizes."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, spark_schema)


def blocks(sizes: pa.Array, block_size: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices whose `sizes` sum to about `block_size`, or more for an oversized row."""
    block_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // block_size
    bounds = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(bounds) if end > start]


def _to_record_batch(values: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(values, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
