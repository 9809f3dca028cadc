"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of the corpus tables, and
processes the full output of the previous stage. All stages except the last preserve their input
columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from beatbook.llm.inputs import read_table
from beatbook.llm.jaccard import drop_near_duplicates
from beatbook.llm.packing import build_packing_manifest
from beatbook.llm.quality_rules import apply_quality_rules, add_text_metrics
from beatbook.llm.toxicity import fit_toxicity, score_toxicity
from beatbook.llm.training import THRESHOLD
from beatbook.sources.scratch import materialize


def _with_document_struct(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select `input_columns` and nest the full row in `document` to avoid overwriting columns."""
    return docs.select(struct("*").alias("document"), *input_columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents' `labels` and drop those it classifies as toxic.

    Null and empty texts are scored by the model's bias alone. Without labels, no rows are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(_with_document_struct(docs, "text"), model)
    return scored_df.filter(col("score") < THRESHOLD).select("document.*")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or outside their language's metric ranges."""
    flagged_df = apply_quality_rules(
        add_text_metrics(_with_document_struct(docs, "text", "lang")).drop("text")
    )
    return flagged_df.filter("kept").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. A null or empty text yields one end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
