"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from beatbook.catalog import load_reference_sql
from beatbook.llm import jaccard
from beatbook.llm.inputs import read_table
from beatbook.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    near_duplicate_groups,
)
from tests.compare import assert_tables_equal, run_duckdb_query, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    prose,
    with_conflicting_columns,
    create_docs_df,
    words_of,
)


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(bool(words), len(words) - shingle_size + 1))
        shingle_sets[doc_id] = {
            hash(tuple(words[i : i + shingle_size])) for i in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and clusters[left_id] is not clusters[right_id]
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                merged = clusters[left_id] | clusters[right_id]
                clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id])) for doc_id in texts
    )


def generate_adversarial_texts():
    """Generate near-duplicates with and without their original, a chain and low-vocabulary text."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB ", "b a", "É", "é"]
    for include_original in (True, False):
        base_words = generate_words(rng, 120)
        for _ in range(70):
            words = base_words + generate_words(rng, rng.choice([0, 0, 3, 12]))
            for i in rng.sample(range(120), rng.randint(1, 5)):
                words[i] = rng.choice(["x", "y", ""])
            texts.append(" ".join(words))
        texts += [" ".join(base_words)] * 100 * include_original
    source_words = generate_words(rng, 300)
    texts += [" ".join(source_words[i : i + 100]) for i in range(0, 200, 5)]
    texts += [" ".join(rng.choices("pq", k=rng.randint(1, 25))) for _ in range(100)]
    texts += [" ".join(source_words[:60] + generate_words(rng, n)) for n in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard, "_BROADCAST_KEYS", 0)
    texts = generate_adversarial_texts()
    components_df = jaccard_components(
        with_conflicting_columns(documents(spark, texts), "node", "size"), size, percent
    )
    assert collect_sorted_rows(components_df) == brute_force_clusters(
        dict(enumerate(texts)), size, percent
    )


def test_threshold_is_inclusive_and_long_documents_are_not_truncated(spark):
    def generate_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    texts = [
        generate_text("a", 100),
        generate_text("a", 90),
        generate_text("b", 100),
        generate_text("b", 89),
    ]
    texts += [
        generate_text("c", 50_000),
        generate_text("c", 45_000),
        generate_text("c", 55_556),
    ]
    components_df = jaccard_components(documents(spark, texts), 3, 90)
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == list(
        enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(1)
    first, second, third = (prose(rng, 200) for _ in range(3))
    rows = [(5, first), (2, f"{first} more"), (2, f"{first} more"), (None, first)]
    rows += [(5, second), (None, third), (None, third), (7, None), (7, None), (8, "")]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "row", "row_hash", "cluster"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, third), (2, f"{first} more"), (5, second), (7, None), (8, "")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force_and_reference_sql(spark, sample):
    texts = dict(
        collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    components_df = near_duplicate_groups(spark, sample)
    assert collect_sorted_rows(components_df) == brute_force_clusters(texts, 3, 90)
    assert_tables_equal(
        components_df.toArrow(),
        run_duckdb_query(sample, load_reference_sql("near_duplicate_groups")),
    )
