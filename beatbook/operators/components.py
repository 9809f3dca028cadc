"""Connected components by randomised contraction.

In each iteration every node takes two hops, each to the neighbour with the smallest hash, and picks
the visited node with the smaller hash as its leader. Stars and cliques merge in one iteration, and
any graph, including a long chain, shrinks by a constant factor on average, so the number of
iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatbook.operators.grouping import aggregate
from beatbook.operators.joins import lookup_join
from beatbook.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its `component`, given undirected bigint edges (`a`, `b`).

    Each component is identified by one of its nodes. Nodes that have only self-loops are omitted.
    Every iteration is materialised, so losing an executor recomputes at most one iteration.
    """
    leader_maps: list[DataFrame] = []
    edges, num_edges = _materialise_edges(edges)
    while num_edges:
        leader_maps.append(materialize(_choose_leaders(edges, seed=len(leader_maps))))
        edges, num_edges = _materialise_edges(_contract_edges(edges, leader_maps[-1]))

    labels = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leaders in reversed(leader_maps):
        labelled = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _materialise_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    unique_edges = (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(unique_edges, "count(*) AS edges")
    return materialized, metrics["edges"]


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    next_hops = aggregate(
        directed_edges, ["node"], f"min_by(other, xxhash64({seed}, other)) AS first"
    )
    return lookup_join(
        next_hops, next_hops.toDF("first", "second"), ["first"]
    ).selectExpr(
        "node",
        f"if(xxhash64({seed}, first) < xxhash64({seed}, second), first, second) AS leader",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    return edges.selectExpr("leader_a AS a", "leader_b AS b")
