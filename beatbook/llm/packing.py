"""Pack tokenised documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for the best-fitting pair of unpacked pieces, if that leaves less unused capacity (Friesen
and Langston, "Analysis of a compound bin packing algorithm", 1991).
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from tokenizers import Tokenizer

from beatbook.llm.batches import (
    BLOCK_BYTES,
    kept_for_step,
    map_text_blocks,
    to_string_list,
    distribute_package,
    sanitized_text_column,
)
from beatbook.llm.inputs import read_table, get_vocabulary_path
from beatbook.llm.words import (
    WordEncoder,
    counts_to_bounds,
    expand_ids,
    bounds_to_run_indices,
    pack_ids,
    pack_lists,
    split_on_whitespace,
)
from beatbook.operators.grouping import aggregate
from beatbook.sources.scratch import materialize_with_metrics

SEQUENCE_TOKENS = 4096
# Target pieces per pool. Each pool is packed independently and leaves about one partial sequence.
POOL_PIECES = 16_384


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each row, append `end_id`, and split the result every `capacity` tokens.

    Each piece has a `doc_id`, an index `piece`, a `start` offset in the document, a `length`, and
    `ids` encoded as little-endian 32-bit integers. Null or empty text yields only `end_id`.
    Duplicate rows and rows with a null id are processed normally, and other columns are dropped.
    Set `by_word` if the tokenizer discards whitespace: it produces the same ids while tokenising
    each distinct word only once.
    """

    def split_block(block: pa.RecordBatch) -> list:
        ids, bounds = _tokenise(block["text"], tokenizer_path, by_word)
        ids = np.insert(ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        piece_bounds = counts_to_bounds(-(-doc_lengths // capacity))
        doc_idx = bounds_to_run_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        lengths = np.minimum(capacity, doc_lengths[doc_idx] - piece_idx * capacity)
        packed_ids = pack_ids(ids, counts_to_bounds(lengths))
        return [
            block["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            packed_ids,
        ]

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text_column())
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_blocks(
        texts, split_block, schema, BLOCK_BYTES * (4 if by_word else 1)
    )


def _tokenise(
    texts: pa.Array, path: str, by_word: bool
) -> tuple[np.ndarray, np.ndarray]:
    if by_word:
        words = split_on_whitespace(texts)
        return expand_ids(_get_word_encoder(path)(words.distinct), words)
    ids_per_text = [
        np.array(ids, np.int32) for ids in _encode(path, to_string_list(texts))
    ]
    return np.concatenate(ids_per_text), counts_to_bounds(
        [len(ids) for ids in ids_per_text]
    )


@kept_for_step
def _load_tokenizer(path: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def _encode(path: str, texts: list[str]) -> list[list[int]]:
    encodings = _load_tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


@kept_for_step
def _get_word_encoder(path: str) -> WordEncoder:
    return WordEncoder(lambda words: pack_lists(_encode(path, words)))


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`; pieces in a sequence are contiguous from 0.

    Pieces are materialized and hash-partitioned into pools, so every pool reflects the corpus's
    length distribution and no source or group of duplicates can cause skew. Pieces of equal length
    are packed in (`doc_id`, `piece`) order. Raises `ValueError` if any `length` is null, below 1 or
    above `capacity`.
    """
    distribute_package(pieces.sparkSession)
    materialized, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"),
        "count(*) AS pieces",
        f"count_if(length BETWEEN 1 AND {capacity}) AS fitting",
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    num_pools = max(1, math.ceil(metrics["pieces"] / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = pack_best_two_fit(pool["length"].to_pylist(), capacity)
        sequence_ids = bins * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Salt with the file row index, which spreads duplicate rows and is stable across task retries.
    pool_hash = xxhash64(
        "doc_id", "piece", materialized.metadataColumn("_metadata")["row_index"]
    )
    pooled = materialized.select(
        struct("*").alias("row"),
        *("doc_id", "piece", "length"),
        pmod(pool_hash, lit(num_pools)).cast("int").alias("pool"),
    )
    schema = pooled.selectExpr(
        "row", "0L AS sequence_id", "0L AS offset"
    ).schema.toNullable()
    num_partitions = min(
        num_pools, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    assigned_pieces = (
        pooled.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return assigned_pieces.select("row.*", "sequence_id", "offset")


def pack_best_two_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    unpacked = _UnpackedItems(lengths)
    bin_idx = 0
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        if free_space and len(items) > 1:
            shortest = lengths[items[-1]]
            pair = unpacked.best_pair_within(free_space + shortest)
            if sum(pair) > shortest:
                unpacked.put_back(items.pop(), shortest)
                items += [unpacked.take(length) for length in pair]
        bins[items] = bin_idx
        offsets[items] = counts_to_bounds([lengths[item] for item in items])[:-1]
        bin_idx += 1
    return bins, offsets


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self._counts = np.bincount(np.array(lengths, np.int64))
        self.lengths = sorted(self._items)

    def longest_within(self, free_space: int) -> int:
        idx = bisect_right(self.lengths, free_space)
        return self.lengths[idx - 1] if idx else 0

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        lengths = np.flatnonzero(self._counts[:free_space])
        shorter = lengths[2 * lengths <= free_space]
        longer = lengths[lengths.searchsorted(free_space - shorter, "right") - 1]
        totals = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), longer + shorter, 0
        )
        if not totals.any():
            return ()
        # Break ties in favour of the most balanced pair, which saves short items for later gaps.
        best_idx = np.flatnonzero(totals == totals.max())[-1]
        return int(longer[best_idx]), int(shorter[best_idx])

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1
        self._items[length].append(item)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    pieces_expr = "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    return aggregate(assigned_pieces, ["sequence_id"], pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence, offset and token checksum, using the word-level vocabulary."""
    path = get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenise_and_split(docs, path, end_id=1, by_word=True)
    return assign_pieces_to_sequences(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into sequences of 4,096 tokens."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))
