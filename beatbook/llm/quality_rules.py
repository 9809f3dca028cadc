"""Rule-based quality filtering using metrics from public tokenisers.

Prose in a given language has a stable characters-per-token ratio, few byte-fallback tokens and high
token diversity. Markup, encoded data, all-caps text and repetitive output do not. Typical values
vary by language, so the tolerance bands are centred on the corpus medians for each language and
script.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor

from beatbook.llm.batches import (
    add_text_columns,
    kept_for_step,
    to_string_list,
    to_utf8_bytes,
)
from beatbook.llm.inputs import read_table, get_vocabulary_path
from beatbook.llm.scripts import NO_LETTER, SCRIPTS, get_script_indices
from beatbook.llm.words import (
    WordEncoder,
    Words,
    expand_ids,
    hash_windows,
    bounds_to_run_indices,
    pack_lists,
    sum_runs,
    split_on_whitespace,
    count_values,
)
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import salted_lookup_join
from beatbook.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# Pre-tokenisation pattern for the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Entropy grows with text length up to about this many tokens, then plateaus.
_ENTROPY_TOKENS = 256
_BASE_RULES_FAILED_SQL = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BANDED_METRICS = (
    "chars_per_piece",
    "chars_per_token",
    "byte_fallback_share",
    "token_evenness",
)
FERTILITY_METRICS = ("script", "n_pieces", "token_entropy", *BANDED_METRICS)


@dataclass(frozen=True)
class ToleranceBands:
    """Allowed deviation from the medians for a document's language and script.

    The `*_share` fields are ratios to the median. The bands widen by `noise / sqrt(n_pieces)` to
    allow for short documents. `min_evenness` is an absolute lower bound that applies even when most
    documents in a language are low quality.
    """

    min_chars_share: float = 0.85
    max_chars_share: float = 2.5
    max_extra_fallback: float = 0.1
    min_evenness_share: float = 0.88
    min_evenness: float = 0.35
    noise: float = 2.0


def add_text_metrics(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `COUNT_METRICS` and `FERTILITY_METRICS` for each full text, split on whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by repeated 5-grams. Pieces come from a SentencePiece model with byte fallback,
    and tokens from a multilingual byte-level BPE model. `token_entropy` is the entropy of the
    pieces in bits, and `token_evenness` is that entropy normalised for text length. `script` is the
    script with the most letters. Null or blank text gets the script 'None' and zero for every
    numeric metric.
    """
    vocab_paths = [
        get_vocabulary_path(name, tokenizer_dir)
        for name in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    ]

    def compute_metrics(texts: pa.Array) -> list:
        words = split_on_whitespace(texts)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        char_counts = sum_runs(word_lengths[words.codes], words.bounds)
        return [
            np.diff(words.bounds),
            char_counts,
            [
                len(text) - len(text.translate(None, SYMBOLS))
                for text in to_utf8_bytes(texts)
            ],
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
            _detect_dominant_scripts(texts),
            *_load_vocabularies(*vocab_paths).fertility(words, char_counts),
        ]

    fields = [f"{name} bigint" for name in COUNT_METRICS]
    fields += ["script string", "n_pieces bigint", "token_entropy double"]
    fields += [f"{name} double" for name in BANDED_METRICS]
    return add_text_columns(docs, compute_metrics, ", ".join(fields))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    codes = pc.dictionary_encode(lines).indices.to_numpy()
    keys, counts = count_values(
        (bounds_to_run_indices(split.offsets.to_numpy()) << 32 | codes)[non_blank]
    )
    return np.bincount(keys >> 32, counts - 1, len(texts)).astype(np.int64)


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_word_keys = (words.owners << 32 | words.codes).astype(np.uint64)
    hashes, starts = hash_windows(doc_word_keys, words.owners, range(REPEAT_WINDOW))
    unique_hashes, counts = count_values(hashes)
    is_repeat = pc.is_in(hashes, pa.array(unique_hashes[counts > 1])).to_numpy(
        zero_copy_only=False
    )
    covered = np.zeros(len(words.codes), bool)
    covered[starts[is_repeat, None] + np.arange(REPEAT_WINDOW)] = True
    return sum_runs(covered, words.bounds)


def _detect_dominant_scripts(texts: pa.Array) -> list[str]:
    script_names = []
    for text in to_string_list(texts):
        letter_counts = np.bincount(get_script_indices(text), minlength=len(SCRIPTS))
        letter_counts[NO_LETTER] = 0
        script_names.append(SCRIPTS[letter_counts.argmax()])
    return script_names


class _Vocabularies:
    def __init__(self, piece_path: str, ranks_path: str) -> None:
        self._model = model = SentencePieceProcessor(model_file=piece_path)
        self._is_byte = np.array(model.is_byte(list(range(model.vocab_size()))))
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_level = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._encoder = WordEncoder(self._encode)

    def _encode(self, words: list[str]) -> pa.Array:
        """Return each word's piece ids, followed by its negated byte-level token count."""
        encoded = self._model.encode(words, num_threads=1)
        for word, ids in zip(words, encoded):
            ids.append(-len(self._byte_level.encode_ordinary(f" {word}")))
        return pack_lists(encoded)

    def fertility(self, words: Words, char_counts: np.ndarray) -> list[np.ndarray]:
        entries, bounds = expand_ids(self._encoder(words.distinct), words)
        keys, counts = count_values(
            bounds_to_run_indices(bounds) << 32 | entries.view(np.uint32)
        )
        doc_indices, ids = keys >> 32, keys.astype(np.int32)
        token_counts = np.bincount(
            doc_indices, counts * np.maximum(-ids, 0), len(char_counts)
        )
        doc_indices, ids, counts = (
            values[ids >= 0] for values in (doc_indices, ids, counts)
        )
        piece_counts = np.bincount(doc_indices, counts, len(char_counts)).astype(
            np.int64
        )
        probs = counts / piece_counts[doc_indices]
        entropy = np.bincount(doc_indices, probs * np.log2(1 / probs), len(char_counts))
        return [
            piece_counts,
            entropy,
            char_counts / np.maximum(piece_counts, 1),
            char_counts / np.maximum(token_counts, 1),
            np.bincount(doc_indices, probs * self._is_byte[ids], len(char_counts)),
            entropy / np.log2(np.clip(piece_counts, 2, _ENTROPY_TOKENS)),
        ]


@kept_for_step
def _load_vocabularies(piece_path: str, ranks_path: str) -> _Vocabularies:
    return _Vocabularies(piece_path, ranks_path)


def compute_median_fertility(metrics_df: DataFrame) -> DataFrame:
    """Compute `usual_<metric>` medians per `lang` and `script` for texts that pass the base rules.

    Duplicates count once. Values are rounded to three decimals to bound the median's memory use.
    """
    valid_df = (
        metrics_df.filter(f"NOT ({_BASE_RULES_FAILED_SQL})")
        .select("lang", "script", *BANDED_METRICS)
        .distinct()
    )
    median_exprs = [
        f"median(round({name}, 3)) AS usual_{name}" for name in BANDED_METRICS
    ]
    return aggregate(valid_df, ["lang", "script"], *median_exprs)


def apply_quality_rules(
    metrics_df: DataFrame,
    medians_df: DataFrame | None = None,
    bands: ToleranceBands = ToleranceBands(),
) -> DataFrame:
    """Add `base_failed`, `kept` and `reason` (the first failed rule) to the document metrics.

    The base rules reject texts that are repetitive or too short, including null and empty ones.
    The bands are relative to `medians_df`, which defaults to `compute_median_fertility` of the
    input. Documents with a null `lang` are compared with other unlabelled documents in the same
    script. For a language missing from `medians_df`, the only band applied is `min_evenness`.
    Every row is evaluated, and duplicate rows get the same result.
    """
    if medians_df is None:
        metrics_df = materialize(metrics_df)
        medians_df = materialize(compute_median_fertility(metrics_df))
    margin = f"{bands.noise}D / sqrt(greatest(n_pieces, 1))"
    rules = {"base": _BASE_RULES_FAILED_SQL} | {
        name: f"{name} NOT BETWEEN usual_{name} * ({bands.min_chars_share}D - {margin})"
        f" AND usual_{name} * ({bands.max_chars_share}D + {margin})"
        for name in ("chars_per_piece", "chars_per_token")
    }
    rules["byte_fallback_share"] = (
        f"byte_fallback_share > usual_byte_fallback_share + {bands.max_extra_fallback}D + {margin}"
    )
    rules["token_evenness"] = (
        f"token_evenness < greatest({bands.min_evenness}D,"
        f" usual_token_evenness * {bands.min_evenness_share}D)"
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )

    metrics_df = metrics_df.drop("base_failed", "kept", "reason")
    wrapped_df = metrics_df.select(
        struct("*").alias("row"), "lang", *COUNT_METRICS, *FERTILITY_METRICS
    )
    return (
        salted_lookup_join(wrapped_df, medians_df, ["lang", "script"])
        .selectExpr(
            "row",
            f"{_BASE_RULES_FAILED_SQL} AS base_failed",
            f"CASE {cases} END AS reason",
        )
        .selectExpr("row.*", "base_failed", "reason IS NULL AS kept", "reason")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokeniser fertility and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    result_df = apply_quality_rules(add_text_metrics(docs).drop("text"))
    return result_df.select(
        "doc_id", *COUNT_METRICS, "base_failed", "kept", "reason", *FERTILITY_METRICS
    )
