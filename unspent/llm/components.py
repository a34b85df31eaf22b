"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from unspent.functions.columns import project, aggregate_by
from unspent.operators.membership import join_lookup
from unspent.operators.relational import materialize


def connected_components(input_edges: DataFrame, scratch: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots themselves have no row.

    ``input_edges`` has columns ``a`` and ``b``, of any orderable type. No step increases the edge
    count, and long chains shrink geometrically. The result is materialized in the ``scratch`` directory.
    """

    def find_min_neighbours(edges: DataFrame) -> DataFrame:
        return materialize(aggregate_by(edges, ["node"], least="min(root)"), scratch)

    edges = project(input_edges, node="greatest(a, b)", root="least(a, b)").filter(
        "node != root"
    )
    edges = materialize(edges.distinct(), scratch)
    while not _is_star_forest(edges):
        # Large-star connects a node's larger neighbours to its minimum neighbour; small-star then does
        # the same for the node and its smaller neighbours.
        parents = find_min_neighbours(edges).withColumnRenamed("node", "root")
        edges = project(
            join_lookup(edges, parents, "root", how="left"),
            "node",
            root="coalesce(least, root)",
        )
        edges = materialize(edges, scratch)
        edges = join_lookup(edges, find_min_neighbours(edges), "node")
        edges = materialize(
            project(
                edges, node="if(root = least, node, root)", root="least"
            ).distinct(),
            scratch,
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        aggregate_by(
            endpoints, ["node"], is_unsettled="bool_or(has_root) AND count(*) > 1"
        )
        .filter("is_unsettled")
        .isEmpty()
    )
