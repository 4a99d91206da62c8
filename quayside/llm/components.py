"""Connected components of an edge list, computed without collecting any component into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate
from quayside.functions.joins import lookup_join
from quayside.session import checkpointed


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller and deduplicate. ``moved`` is true if any duplicate moved."""
    oriented_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour", "moved"
    )
    return checkpointed(
        aggregate(oriented_df, ["node", "neighbour"], moved="bool_or(moved)")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable ID) for every node that can reach a smaller one.

    A node's parent is the minimum of its smaller neighbours. Each iteration points a node at its
    grandparent and reattaches its other edges to its parent. Path lengths halve, the edge count never
    grows, and the loop converges when every component is a star. Edges with a null endpoint are ignored.
    """
    oriented_df = _orient_edges(
        edges_df.toDF("a", "b").selectExpr("a", "b", "true AS moved")
    )
    while not oriented_df.filter("moved").isEmpty():
        parents_df = checkpointed(
            aggregate(oriented_df, ["node"], parent="min(neighbour)")
        )
        joined_df = lookup_join(
            lookup_join(
                oriented_df, parents_df.toDF("neighbour", "beyond"), ["neighbour"]
            ),
            parents_df,
            ["node"],
        )
        oriented_df = _orient_edges(
            joined_df.selectExpr(
                "IF(neighbour = parent, node, parent) AS a",
                "coalesce(beyond, neighbour) AS b",
                "neighbour != parent OR beyond IS NOT NULL AS moved",
            )
        )
    return oriented_df.selectExpr("node AS id", "neighbour AS component")
