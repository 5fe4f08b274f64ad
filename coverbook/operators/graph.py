"""Connected components and root finding, in iterations logarithmic in the longest path.

Each iteration is materialized to shared storage, so query plans stay short and a lost executor
costs at most the current iteration. Resolved nodes drop out, and joins use ``skew_join``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from coverbook.frames import partition_by_row_count, union_all
from coverbook.operators.skew import skew_join
from coverbook.sources.scratch import materialize, materialize_with_count

# Reuse each hash seed for this many iterations, so a high-degree node with a low hash can merge
# all its neighbours. Reseeding every iteration would merge only half of them each time.
PASSES_PER_HASH = 3


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph, given as a two-column edge list, by component.

    Returns ``node`` and ``component``, the id of an arbitrary member, for each node connected to
    another. Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node
    merges into the neighbour with the lowest hash, which removes a constant fraction of the nodes
    in expectation regardless of topology, until no edges remain.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(raw_edges))
    mappings = []
    while edge_count:
        targets = _find_merge_targets(edges, seed=len(mappings) // PASSES_PER_HASH)
        mappings.append(materialize(partition_by_row_count(targets, 2 * edge_count)))
        edges, edge_count = materialize_with_count(
            partition_by_row_count(_contract_edges(edges, mappings[-1]), edge_count)
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping in reversed(mappings):
        labels = _compose_mappings(mapping, labels)
    return labels.toDF("node", "component")


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root, given (node, parent) id pairs with one parent per node.

    Returns ``node``, its root ``origin`` and depth ``steps``; the last two are null if the path
    reaches a cycle. Pointer jumping doubles the distance covered in each iteration. Acyclic paths
    resolve at least one node per iteration, so if none resolves, the rest never will.
    """
    pending = parents.toDF("node", "origin").withColumns(
        {"steps": lit(1).cast("bigint"), "arrived": lit(False)}
    )
    pending, pending_count = materialize_with_count(pending)
    resolved_dfs = []
    while pending_count:
        ancestors = union_all([pending, *resolved_dfs]).select(
            col("node").alias("origin"),
            struct("origin", "steps", "arrived").alias("ahead"),
        )
        updated = skew_join(
            pending, ancestors, "origin", "left", spread_by="node"
        ).select(
            "node",
            coalesce("ahead.origin", "origin").alias("origin"),
            (col("steps") + coalesce("ahead.steps", lit(0))).alias("steps"),
            coalesce("ahead.arrived", lit(True)).alias("arrived"),
        )
        updated, new_pending_count = materialize_with_count(updated, ~col("arrived"))
        resolved_dfs.append(updated.where("arrived"))
        pending = updated.where(~col("arrived"))
        if new_pending_count == pending_count:
            break
        pending_count = new_pending_count

    root_cols = [
        when(col("arrived"), col(name)).alias(name) for name in ("origin", "steps")
    ]
    return union_all([pending, *resolved_dfs]).select("node", *root_cols)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    pairs = edges.toDF("a", "b").where(col("a") != col("b"))
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(col_name):
        return xxhash64(lit(seed), col_name)

    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("other", hash_node("other")).alias("other")
    )
    target = when(hash_node("other") < hash_node("node"), col("other")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", target.alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their merge targets and return the remaining edges."""
    remapped = skew_join(edges, mapping.toDF("a", "new_a"), "a", spread_by="b")
    remapped = skew_join(
        remapped, mapping.toDF("b", "new_b"), "b", spread_by="a", weigh=edges
    )
    return _normalize_edges(remapped.select("new_a", "new_b"))


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Apply ``next_mapping`` to each node's target, leaving unmatched targets unchanged."""
    joined = skew_join(
        mapping,
        next_mapping.toDF("target", "onward"),
        "target",
        "left",
        spread_by="node",
    )
    return joined.select("node", coalesce("onward", "target").alias("target"))
