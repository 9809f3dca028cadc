"""Helpers for building small test corpora. All words, texts and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_df_from_tuples

SYLLABLES = (
    "an",
    "the",
    "re",
    "ing",
    "or",
    "st",
    "ble",
    "ou",
    "tion",
    "ly",
    "ed",
    "sh",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34 !!",
    "  Two  spaces,\ttabs\r\nand\n\nlines ",
    "no\N{NO-BREAK SPACE}break \x00 \x1c \x85 \N{LINE SEPARATOR}",
    "e\N{COMBINING ACUTE ACCENT} İSTANBUL ΟΔΟΣ",
    "漢字かな😀 ጤና 𝔘𝔫𝔦",
    "it's <|endoftext|> <s> <0x41> <unk>",
    "x" * 3000,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(rng, num_words, syllables))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential document IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df_from_tuples(spark, "doc_id bigint, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal 'mine' columns whose names may collide with an operator's own columns."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*column_names, "odd.name"))
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
