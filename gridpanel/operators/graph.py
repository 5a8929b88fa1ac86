"""Chain resolution and connected components, in a number of iterations logarithmic in their size.

Each iteration is materialized to shared scratch storage, so query plans stay small and a lost
executor costs at most one iteration. To handle skew, hot nodes only go through partial aggregates
and joins that are salted or split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.operators.reshape import union_by_name
from gridpanel.storage.scratch import materialize

# Number of salt buckets that the edges to a single root are spread over in a join.
_NUM_SALTS = 128


def follow_chains(edges: DataFrame) -> DataFrame:
    """Follow ``(node, successor)`` edges, at most one per node, to each chain's terminal node.

    Returns ``(node, final, hops)``, with ``final`` and ``hops`` null if the chain enters a cycle.
    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes. If an
    iteration resolves no nodes, no later one can.
    """
    initial = edges.selectExpr(
        "node", "successor AS target", "1L AS hops", "false AS arrived"
    )
    unresolved, resolved = materialize(initial), []
    while True:
        pointers = union_by_name([unresolved, *resolved]).toDF(
            "target", "onward", "more_hops", "ends"
        )
        advanced = materialize(
            unresolved.join(pointers, "target", "left").selectExpr(
                "node",
                "coalesce(onward, target) AS target",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(ends, true) AS arrived",
            )
        )
        unresolved = advanced.filter("NOT arrived")
        newly_resolved = advanced.filter("arrived")
        if newly_resolved.isEmpty():
            break
        resolved.append(newly_resolved)
    return union_by_name([unresolved, *resolved]).selectExpr(
        "node", "IF(arrived, target, NULL) AS final", "IF(arrived, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node; a component's root is its minimum node.

    ``edges`` has two columns. The large-star and small-star steps of Kiveris, Lattanzi,
    Mirrokni, Rastogi and Vassilvitskii (2014) alternate until every component is a star.
    """
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = materialize(oriented.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def one_edit_links(texts: DataFrame, column: str) -> DataFrame:
    """Return edges forming the same components as all pairs of distinct texts at edit distance 1.

    Each such pair shares a pattern with a single wildcard for a substituted or inserted character.
    A pattern has at most one text per character of the alphabet, each linked only to the minimum.
    The texts must not contain ``?``, which is used as the wildcard.
    """
    patterns = texts.selectExpr(
        f"`{column}` AS text", f"explode(sequence(0, 2 * length(`{column}`))) AS cut"
    ).selectExpr(
        "text",
        "concat(left(text, cut DIV 2), '?', substr(text, (cut + 3) DIV 2)) AS pattern",
    )
    min_text = F.min("text").over(Window.partitionBy("pattern"))
    return patterns.select("text", min_text.alias("least_text")).filter(
        "text != least_text"
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS least_root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = _min_root_per_node(edges).toDF("root", "least_root")
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(_NUM_SALTS)))
    salted_min_roots = salted.select("root", "salt").distinct().join(min_roots, "root")
    joined = salted.join(salted_min_roots, ["root", "salt"], "left")
    return joined.selectExpr("node", "coalesce(least_root, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_root_per_node(edges), "node", "left")
    new_edges = joined.selectExpr(
        "IF(root = least_root, node, root) AS node", "least_root AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    violation_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
