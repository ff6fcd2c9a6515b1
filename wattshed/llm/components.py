"""Connected components by alternating stars (Kiveris et al., "Connected components in MapReduce and beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wattshed.llm.steps import aggregate_group_totals, checkpoint_narrow


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in ``links`` to its ``component``, identified by its smallest node. That node gets no row.

    ``links`` has two integer columns. The number of iterations is logarithmic in the node count, and the edge count
    never grows. Neighbours are aggregated rather than collected into lists, so nodes may have any degree.
    """
    pairs = links.toDF("one", "other").where("one <> other")
    edges = checkpoint_narrow(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_narrow(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    roles = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS is_child), struct(parent AS id, 0 AS is_child)))"
    )
    violations = (
        roles.groupBy("id")
        .agg(expr("max(is_child) = 1 AND count(*) > 1 AS tangled"))
        .where("tangled")
    )
    return violations.count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_group_totals(edges, "node", F.min("parent").alias("lowest")).drop(
        "count"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_parents(edges).toDF("parent", "lowest"), "parent", "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_parents(edges), "node")
    relinked = joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return relinked.distinct()
