"""Connected components of a graph of pairs, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex of ``edges`` (a, b).

    Returns id and component_id for every vertex that has an edge to another one.
    Edges are moved to ever smaller neighbours until each vertex points to the
    smallest of its component; the number of rounds grows with the logarithm of
    the graph's size, and each keeps one number per vertex."""
    pair = lambda a, b: [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    edges = stored(edges.where(F.col("a") != F.col("b")).select(*pair("a", "b")).distinct(), "edges")
    mark = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        mark = now
        # Larger neighbours of a vertex are tied to its smallest neighbour ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(*pair("b", "low")).distinct()
        # ... and then the smaller ones, with the vertex itself.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        near = large.join(lowest, "a").where(F.col("b") != F.col("low")).select(*pair("b", "low"))
        edges = stored(near.unionByName(lowest.select(*pair("a", "low"))).distinct(), "edges")
