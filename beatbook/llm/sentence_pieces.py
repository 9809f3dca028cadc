"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A large document is split into chunks at fixed offsets. Each chunk produces a small transfer matrix
of the best scores between its boundary states. A max-plus scan over the matrices finds the state at
every boundary, and each chunk is then backtraced independently. The resulting ids match those of
the unsplit text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, length, when
from sentencepiece import SentencePieceProcessor

from beatbook.llm.batches import (
    add_text_columns,
    blocks,
    map_groups,
    map_text_blocks,
    to_string_list,
    distribute_package,
    sanitized_text_column,
)
from beatbook.llm.inputs import read_table, get_vocabulary_path
from beatbook.llm.piece_lattice import Chunk, Lattice, find_boundary_states
from beatbook.llm.words import counts_to_bounds
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join
from beatbook.sources.scratch import materialize

CHUNK_CHARS = 32_768
WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@cache
def _model(path: str) -> SentencePieceProcessor:
    model = SentencePieceProcessor(model_file=path)
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    return model


@cache
def load_lattice(path: str) -> Lattice:
    """Build the lattice for a SentencePiece model file, which must support byte fallback."""
    model = _model(path)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(piece_id).replace(WORD_MARK, " "): (
            piece_id,
            model.get_score(piece_id),
        )
        for piece_id in range(model.vocab_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    # BPE scores are negated ranks, whereas unigram scores are log probabilities.
    is_bpe = all(score.is_integer() for _, score in pieces.values())
    return Lattice(pieces, byte_ids, is_bpe)


def _normalise_texts(texts: pa.Array, path: str) -> list[str]:
    return [
        _model(path).normalize(text).replace(WORD_MARK, " ")
        for text in to_string_list(texts)
    ]


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add `ids`, the piece ids of the full `text`, and `round_trip`, whether they decode to it.

    The model file must be available on every executor.
    Texts of up to `chunk_chars` characters are encoded as a single chunk, without a shuffle. The
    result does not depend on `chunk_chars`, except when unigram paths tie. Null or empty text
    produces no ids. No other column is read, so duplicate rows and rows with null or duplicate
    document ids are preserved.
    """

    def encode(texts: pa.Array) -> list:
        ids, bounds = load_lattice(model_path).encode(
            _normalise_texts(texts, model_path)
        )
        id_lists = pa.ListArray.from_arrays(bounds, ids)
        return [
            id_lists,
            list(map(eq, _decode_ids(id_lists, model_path), to_string_list(texts))),
        ]

    docs = docs.drop("ids", "round_trip")
    is_large = length(sanitized_text_column()) > chunk_chars
    large_df = materialize(
        docs.filter(is_large).selectExpr(
            "struct(*) AS row", "unhex(sha2(text, 256)) AS key"
        )
    )
    texts_df = large_df.select("key", "row.text").select("key", sanitized_text_column())
    encoded_df = lookup_join(
        large_df, _scan(texts_df, model_path, chunk_chars).toDF("key", "ids"), ["key"]
    )
    decoded_df = decode_pieces(
        encoded_df.withColumn("ids", coalesce("ids", array())), model_path
    )
    small_df = add_text_columns(
        docs.filter(~is_large), encode, "ids array<int>, round_trip boolean"
    )
    return small_df.union(
        decoded_df.selectExpr("row.*", "ids", "decoded = make_valid_utf8(row.text)")
    )


def _scan(texts_df: DataFrame, path: str, chunk_chars: int) -> DataFrame:
    """Encode texts in chunks and return the ids for each `key`. Duplicates are encoded once."""

    def split_into_chunks(batch: pa.RecordBatch) -> list:
        rows = [
            (key, chunk_idx, *chunk)
            for key, text in zip(
                batch["key"].to_pylist(), _normalise_texts(batch["text"], path)
            )
            for chunk_idx, chunk in enumerate(
                load_lattice(path).chunks(text, chunk_chars)
            )
        ]
        return list(zip(*rows)) or [[]] * 5

    def iter_chunks(batch: pa.RecordBatch) -> map:
        return map(Chunk, *(batch[field].to_pylist() for field in Chunk._fields))

    def build_matrices(batch: pa.RecordBatch) -> list:
        matrices = map(load_lattice(path).transfer_matrix, iter_chunks(batch))
        return [batch["key"], batch["number"], [matrix.tolist() for matrix in matrices]]

    def resolve_states(group: pa.Table) -> list:
        group = group.sort_by("number")
        states = find_boundary_states(
            [np.array(matrix.as_py()) for matrix in group["matrix"]]
        )
        return [group["key"].to_pylist(), range(len(group)), states[:-1], states[1:]]

    def backtrace_chunks(batch: pa.RecordBatch) -> list:
        states = batch["entry"].to_pylist(), batch["exit"].to_pylist()
        ids = map(load_lattice(path).backtrace, iter_chunks(batch), *states)
        return [batch["key"], batch["number"], list(ids)]

    key_schema = "key binary, number int"
    chunks_df = map_text_blocks(
        texts_df, split_into_chunks, f"{key_schema}, text string, start int, stop int"
    )
    chunks_df = materialize(chunks_df.distinct())
    matrices_df = map_text_blocks(
        chunks_df, build_matrices, f"{key_schema}, matrix array<array<double>>"
    )
    states_df = map_groups(
        matrices_df, "key", resolve_states, f"{key_schema}, entry int, exit int"
    )
    joined_df = chunks_df.join(states_df, ["key", "number"])
    ids_df = map_text_blocks(
        joined_df, backtrace_chunks, f"{key_schema}, ids array<int>"
    )
    return aggregate(
        ids_df, ["key"], "flatten(sort_array(collect_list(struct(number, ids))).ids)"
    )


@cache
def _load_piece_bytes(path: str) -> pa.Array:
    """Return a lookup table of UTF-8 bytes by piece id, ending with an empty sentinel entry."""
    model = _model(path)

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if model.is_control(piece_id) or model.is_unknown(piece_id):
            return model.decode([piece_id]).encode()
        return piece.replace(WORD_MARK, " ").encode()

    return pa.array(
        [*map(piece_to_bytes, range(model.vocab_size())), b""], pa.large_binary()
    )


def _decode_ids(id_lists: pa.ListArray, path: str) -> list[str]:
    piece_bytes = _load_piece_bytes(path)
    sentinel_id = len(piece_bytes) - 1
    ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
    _, offsets, data = piece_bytes.take(
        np.minimum(ids.view(np.uint32), sentinel_id)
    ).buffers()
    bounds = counts_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
    splits = np.frombuffer(offsets, np.int64, len(ids) + 1)[bounds].tolist()
    prefix = " " * _model(path).normalize("a").startswith(WORD_MARK)
    return [
        str(data[a:b], "utf-8", "replace").removeprefix(prefix)
        for a, b in pairwise(splits)
    ]


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    A null `ids` array decodes to null. Null, control and out-of-range ids are skipped, and byte
    pieces that form invalid UTF-8 become U+FFFD. As in SentencePiece, the word boundary marker
    decodes to a space.
    """
    distribute_package(df.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for block in blocks(id_lists.value_lengths().fill_null(0)):
                yield pa.array(_decode_ids(id_lists[block], model_path), pa.string())

    ids = col("ids").cast("array<int>")
    return df.withColumn("decoded", when(ids.isNotNull(), decode(ids)))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = encode_pieces(docs, get_vocabulary_path("piece_bpe_32k.model"))
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )
