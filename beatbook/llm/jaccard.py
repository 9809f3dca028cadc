"""Exact Jaccard similarity self-join over word shingles, using vertical partitioning.

Shingles are globally ordered, rarest first, and the ordering is partitioned into fragments. A
segment is the subset of a document's shingles in one fragment. Overlap is computed per fragment and
summed per document pair, so no task needs to hold two full sets (Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics", 2017).

Three lossless filters keep the number of candidate pairs close to the number of documents:

- Identical sets are deduplicated, and sets with too many exclusive shingles skip the join.
- Prefix filtering: two sets are compared only if they share a shingle early enough in the ordering
  to reach the threshold.
- Sets that share a prefix shingle are first compared with a pivot, the likeliest match among them.
  Sets that match the pivot are already connected, so only the rest are compared with the whole
  bucket.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct, to_json, xxhash64

from beatbook.llm.batches import add_text_columns
from beatbook.llm.inputs import read_table
from beatbook.llm.words import hash_windows, hash_words, split_on_whitespace
from beatbook.operators.components import connected_components
from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join, salted_lookup_join
from beatbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
)

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

# Exclusive shingles are counted over a fraction of the hash range: the maximum exclusive fraction a
# matching set can have, plus this margin. The margin only affects how many sets reach the join.
_PREFILTER_MARGIN_PERCENT = 15
# Approximate block size for pairing sets that do not match the pivot with the rest of their bucket.
_BLOCK_SETS = 256
# Broadcast lookup tables of up to this many keys (about 50 MB) to avoid shuffling the texts.
_BROADCAST_KEYS = 1_000_000


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A shingle set holds the distinct
    n-grams of `shingle_words` words in the full text; a shorter text becomes a single shingle. Two
    documents match if their Jaccard similarity is at least `percent` percent, and `component_id` is
    the smallest `doc_id` in the connected component. Null and blank texts match nothing. Rows that
    share an id are each matched on their own text, null ids are ignored when taking the minimum,
    and other columns are not read.
    """
    return _cluster_documents(docs, shingle_words, percent).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(cluster IS NULL, doc_id, first_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `jaccard_components`.

    The row with the smallest `doc_id` is kept, with ties broken by a hash of the full row and exact
    duplicates removed. Null and blank texts match nothing, so they keep one row per id.
    """
    row_hash = xxhash64(to_json(struct("*")))
    rows = docs.select(
        struct("*").alias("row"), "doc_id", "text", row_hash.alias("row_hash")
    )
    clustered = _cluster_documents(rows, shingle_words, percent, "row_hash")
    distinct_rows = aggregate(
        clustered, ["cluster", "doc_id", "row_hash"], "count(*) AS repeats"
    )
    representatives = aggregate(
        distinct_rows,
        ["cluster", "if(cluster IS NULL, doc_id, NULL)"],
        "min(struct(doc_id IS NULL AS nameless, doc_id, row_hash, repeats)) AS winner",
    )
    retained = _inner_lookup_join(
        rows, representatives.select("winner.*"), ["doc_id", "row_hash"]
    )
    deduplicated = retained.filter("repeats > 1").dropDuplicates(["doc_id", "row_hash"])
    return retained.filter("repeats = 1").union(deduplicated).select("row.*")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, percent: int, *extra_cols: str
) -> DataFrame:
    """Return each row's `doc_id`, set `size`, `cluster` and smallest id in it (`first_id`)."""
    if shingle_words < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "shingles need a word or more, and the threshold 1 to 100 percent"
        )
    docs = docs.select("doc_id", "text", *extra_cols)
    prefilter_percent = min(100, 100 - percent + _PREFILTER_MARGIN_PERCENT)
    rows = materialize(_with_shingle_sets(docs, shingle_words, prefilter_percent))
    shingle_sets = aggregate(
        rows.filter("size > 0"),
        ["node", "size"],
        "min(doc_id) AS doc_id",
        "count(*) AS copies",
    )
    candidates = lookup_join(
        shingle_sets, _count_exclusive_shingles(rows), ["node"]
    ).filter(f"100 * (size - coalesce(own, 0)) >= {percent} * size")
    with releasing_shuffles(docs.sparkSession):
        segments = materialize(
            _build_segments(_compute_full_shingle_sets(docs, candidates, shingle_words))
        )
        components = connected_components(_find_spanning_edges(segments, percent))

    labelled = materialize(
        lookup_join(shingle_sets, components, ["node"]).selectExpr(
            "node", "doc_id", "coalesce(component, node) AS cluster"
        )
    )
    min_ids = aggregate(labelled, ["cluster"], "min(doc_id) AS first_id")
    clusters = lookup_join(labelled.drop("doc_id"), min_ids, ["cluster"])
    return salted_lookup_join(rows.drop("shingles"), clusters, ["node"])


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = hash_words(words.distinct)[words.codes]
    hashes, starts = hash_windows(word_hashes, words.owners, range(shingle_words))
    shingle_sets = []
    for text_idx, (start, end) in enumerate(
        pairwise(starts.searchsorted(words.bounds).tolist())
    ):
        if end > start:
            shingles = np.sort(hashes[start:end])
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        else:
            text_hashes = word_hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            shingle_sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(text_hashes)] * bool(len(text_hashes)),
                    np.uint64,
                )
            )
    return shingle_sets


def _with_shingle_sets(
    docs: DataFrame, shingle_words: int, range_percent: int
) -> DataFrame:
    """Replace `text` with its shingle set's hash (`node`), `size` and `shingles`.

    `shingles` only includes hashes in the lowest `range_percent` percent of the hash range.
    """
    max_hash = np.uint64((2**64 - 1) * range_percent // 100)

    def compute_set_columns(texts: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        return [
            np.fromiter(map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64).view(
                np.int64
            ),
            list(map(len, shingle_sets)),
            [
                hashes[: hashes.searchsorted(max_hash, "right")].view(np.int64)
                for hashes in shingle_sets
            ],
        ]

    schema = "node bigint, size bigint, shingles array<bigint>"
    return add_text_columns(docs, compute_set_columns, schema).drop("text")


def _count_exclusive_shingles(rows: DataFrame) -> DataFrame:
    """Count each set's `shingles` that appear in no other set, as column `own`."""
    postings = rows.selectExpr("node", "explode(shingles) AS shingle")
    node_ranges = aggregate(
        postings, ["shingle"], "min(node) AS node", "max(node) AS last_node"
    )
    return aggregate(
        node_ranges.filter("node = last_node"), ["node"], "count(*) AS own"
    )


def _inner_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join to a lookup table, broadcasting it when small to avoid shuffling the texts."""
    materialized, metrics = materialize_with_metrics(lookup_df, "count(*) AS keys")
    if metrics["keys"] <= _BROADCAST_KEYS:
        return lookup_join(rows, broadcast(materialized), join_keys, how="inner")
    return salted_lookup_join(rows, materialized, join_keys, how="inner")


def _compute_full_shingle_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute all `shingles` of each distinct candidate set from the text of its `doc_id`."""
    doc_ids = aggregate(candidates, ["doc_id"], "max(copies) AS copies")
    texts = _inner_lookup_join(docs.select("doc_id", "text"), doc_ids, ["doc_id"]).drop(
        "doc_id"
    )
    return materialize(
        _with_shingle_sets(texts, shingle_words, 100).dropDuplicates(["node"])
    )


def _build_segments(shingle_sets: DataFrame) -> DataFrame:
    """Partition each set into sorted `shingles` per `fragment`.

    `onward` counts the set's shingles in this and all later fragments. Shingles are ordered by the
    number of sets containing them, bucketed by powers of two, and then by hash. Each frequency
    bucket is split into two fragments. Shingles exclusive to one set sort first and are omitted.
    """
    postings = shingle_sets.selectExpr("node", "explode(shingles) AS shingle")
    shared = aggregate(postings, ["shingle"], "count(*) AS sets").filter("sets > 1")
    fragments = shared.selectExpr(
        "shingle", "2 * int(log2(sets)) + int(shingle >= 0) AS fragment"
    )
    fragment_postings = lookup_join(
        postings, fragments, ["shingle"], how="inner"
    ).repartition("node")
    suffix_window = "PARTITION BY node ORDER BY fragment DESC"
    return (
        aggregate(
            fragment_postings,
            ["node", "fragment"],
            "sort_array(collect_list(shingle)) AS shingles",
        )
        .selectExpr("*", f"sum(size(shingles)) OVER ({suffix_window}) AS onward")
        .join(shingle_sets.drop("shingles"), "node")
    )


def _find_spanning_edges(segments: DataFrame, percent: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph."""
    # The overlap of two sets is bounded by the suffix that starts at their first shared shingle.
    # `reach` is the size of the largest set that can still match given that bound.
    prefixes = (
        segments.filter(f"100 * onward >= {percent} * size")
        .selectExpr(
            "node",
            "size",
            "copies",
            "onward",
            "posexplode(shingles) AS (place, shingle)",
        )
        .filter(f"100 * (onward - place) >= {percent} * size")
        .selectExpr(
            *("shingle", "node", "size", "copies", "size - onward + place AS earlier"),
            f"(onward - place) * {100 + percent} div {percent} - size AS reach",
        )
    )
    buckets = aggregate(
        prefixes,
        ["shingle"],
        "min(struct(earlier, -copies, node, size, reach)) AS pivot",
        "min(size) AS least_size",
        "max(reach) AS most_reach",
        "count(*) AS members",
    )
    members = materialize(
        lookup_join(prefixes, buckets.filter("members > 1"), ["shingle"], how="inner")
        .filter("reach >= least_size AND size <= most_reach AND node <> pivot.node")
        .selectExpr(
            *("shingle", "size", "reach", "node AS a", "pivot.node AS b"),
            "reach >= pivot.size AND size <= pivot.reach AS promising",
        )
    )
    pivot_edges = materialize(
        _verify_candidate_pairs(members.filter("promising"), segments, percent)
    )
    unmatched = materialize(
        lookup_join(members, pivot_edges, ["a", "b"], how="left_anti")
    )
    return pivot_edges.union(
        _verify_candidate_pairs(
            _generate_candidate_pairs(unmatched, members), segments, percent
        )
    )


def _generate_candidate_pairs(unmatched: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each `unmatched` set with the size-compatible members of its shingle bucket."""
    block_counts = aggregate(
        unmatched, ["shingle"], f"int(ceil(count(*) / {_BLOCK_SETS})) AS blocks"
    )
    left = lookup_join(unmatched, block_counts, ["shingle"], how="inner").selectExpr(
        "shingle",
        "pmod(hash(a), blocks) AS block",
        "a",
        "size AS size_a",
        "reach AS reach_a",
    )
    right = lookup_join(members, block_counts, ["shingle"], how="inner").selectExpr(
        "shingle",
        "explode(sequence(0, blocks - 1)) AS block",
        "a AS b",
        "size",
        "reach",
    )
    return (
        left.join(right, ["shingle", "block"])
        .filter("a <> b AND reach_a >= size AND reach >= size_a")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose overlap, summed over fragments, meets the threshold."""
    left, right = (
        segments.selectExpr(
            f"node AS {side}",
            "fragment",
            f"size AS size_{side}",
            f"shingles AS shingles_{side}",
        )
        for side in ("a", "b")
    )
    segment_pairs = (
        pairs.select("a", "b").distinct().join(left, "a").join(right, ["b", "fragment"])
    )
    overlaps = aggregate(
        segment_pairs,
        ["a", "b", "size_a + size_b AS sizes"],
        "sum(size(array_intersect(shingles_a, shingles_b))) AS overlap",
    )
    return overlaps.filter(f"100 * overlap >= {percent} * (sizes - overlap)").select(
        "a", "b"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 90% Jaccard threshold on word trigrams."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )
