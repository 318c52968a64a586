"""Connected components of a graph with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.operators.scale import materialize_with_size, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(item, component)`` for every node except the smallest in each component.

    ``links`` is an edge list with columns ``a`` and ``b``; ``component`` is the smallest reachable
    id. Edges point from the larger id to the smaller. Each iteration redirects a node's lowest edge
    to its grandparent (pointer jumping) and moves its other edges to its lowest parent, until every
    component is a star. Path lengths roughly halve per iteration, the edge count never grows, and
    a node's neighbors are never collected in one place.
    """
    while True:
        edges = links.filter("a != b").selectExpr(
            "greatest(a, b) AS item", "least(a, b) AS parent"
        )
        edges = stage(edges.distinct())
        active_nodes = materialize_with_size(
            edges.selectExpr("stack(2, item, parent, parent, NULL) AS (item, parent)")
            .groupBy("item")
            .agg(F.min("parent").alias("lowest"), F.count("*").alias("degree"))
            .filter("lowest IS NOT NULL AND degree > 1")
            .drop("degree")
        )
        if not active_nodes.n_rows:
            return edges.toDF("item", "component")
        links = (
            edges.join(active_nodes.for_join, "item", "left")
            .join(active_nodes.for_join.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "if(lowest < parent, lowest, item) AS a",
                "coalesce(grandparent, parent) AS b",
            )
        )


def with_component(
    df: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add the component of ``id_col`` as ``output_col``, defaulting to the id itself."""
    joined = df.join(components.toDF(id_col, "reached"), id_col, "left")
    return joined.withColumn(output_col, F.coalesce("reached", id_col)).drop("reached")


def find_local_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest id reachable from each of ``range(n_nodes)`` via edges ``a[i], b[i]``."""
    roots = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots
