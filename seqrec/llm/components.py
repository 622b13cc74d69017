"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, when

from seqrec.functions.columns import struct_of
from seqrec.llm.corpus import lookup
from seqrec.runtime import materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized, with columns ``a`` and ``b`` and no self-loops. Root nodes have no output row.
    Long chains converge in a logarithmic number of iterations. Neighbours are aggregated to their minimum
    rather than collected into a list, so high-degree nodes are not a bottleneck.
    """
    node = col("node")
    neighbour = col("other")
    root = col("root")
    while True:
        symmetric_edges = edges.select(
            inline(
                array(struct_of(node="a", other="b"), struct_of(node="b", other="a"))
            )
        )
        min_neighbours, [num_unconverged] = materialize_measured(
            symmetric_edges.groupBy(node).agg(
                F.min(neighbour).alias("root"), F.max(neighbour).alias("largest")
            ),
            "neighbours",
            count_if((root < node) & (root != col("largest"))),
        )
        if not num_unconverged:
            return min_neighbours.filter(root < node).select(node, root)
        large_stars = lookup(
            symmetric_edges.filter(neighbour > node), min_neighbours, "node", "inner"
        )
        large_stars = large_stars.select(
            neighbour.alias("a"), least(node, root).alias("b")
        )
        star_centres = large_stars.groupBy("a").agg(F.min("b").alias("root"))
        # Small-star step: keep the edge to the smallest neighbour and reconnect the other neighbours to it.
        source_node = when(col("b") == root, col("a")).otherwise(col("b"))
        small_stars = lookup(large_stars, star_centres, "a", "inner").select(
            source_node.alias("a"), root.alias("b")
        )
        edges = materialize(small_stars.distinct(), "stars")
