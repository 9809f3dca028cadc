"""End-to-end tests of the four pipeline stages on a synthetic corpus with known bad documents."""

from __future__ import annotations

import random

import corpus_pipeline
from beatbook.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.rows import write_parquet

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
LABELS = {"doc_id": "bigint", "toxic": "int"}


def test_each_filter_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: prose(rng, 150) for n in range(100)} | {100: prose(rng, 5000)}
    toxic = {n: f"{prose(rng, 150)} grobnak" for n in range(200, 230)}
    low_quality = {
        300: None,
        301: "",
        302: "too short",
        303: "stuck in a loop again " * 40,
    }
    duplicates = {400: clean[1], 401: f"{clean[2].title()} and more"}
    rows = [
        {"doc_id": n, "text": text}
        for n, text in (clean | toxic | low_quality | duplicates).items()
    ]
    write_parquet(tmp_path / "documents.parquet", COLUMNS, rows + rows[:3])
    labels = [
        {"doc_id": n, "toxic": int(n in toxic)} for n in [*range(70), *range(200, 220)]
    ]
    write_parquet(tmp_path / "labels.parquet", LABELS, labels)

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    docs_df = with_conflicting_columns(
        docs_df, "score", "kept", "document", "n_words", "row"
    )
    expected_ids = {row["doc_id"] for row in rows}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped in zip(
        filters, (toxic, low_quality, duplicates), strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected_ids -= expected_dropped.keys()
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            doc_id for doc_id, in collect_sorted_rows(filtered_df, "doc_id")
        } == expected_ids
        docs_df = filtered_df
    pieces_df = pack(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(pieces_df.filter("piece = 0"), "doc_id") == [
        (n,) for n in clean
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", COLUMNS, [])
    write_parquet(tmp_path / "labels.parquet", LABELS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
