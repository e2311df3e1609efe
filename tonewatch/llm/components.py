"""Compute the connected components of an id graph using only joins and partial aggregations.

Implements the connect, shortcut and alter loop from Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). The edge count never grows, no task collects a node's
adjacency list, and even a path graph converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.frames import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a table of id pairs to its ``root``, the smallest id in its component.

    Roots have no row of their own. Self-loops, duplicates and pairs containing a null are ignored.
    """
    edges = _materialize_edges(pairs)
    while True:
        parents = _materialize_parents(edges)
        if parents.filter(F.col("n_edges") > 1).isEmpty():
            return parents.select("node", F.col("parent").alias("root"))
        lower_parents = parents.select(
            F.col("node").alias("lower"), F.col("parent").alias("above")
        )
        # Shortcut parent edges to the grandparent. Rewire other edges to their endpoints' parents.
        source = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges_with_parents = edges.join(parents, "node").join(
            lower_parents, "lower", "left"
        )
        edges = _materialize_edges(
            edges_with_parents.select(source, F.coalesce("above", "lower"))
        )


def _materialize_edges(pairs: DataFrame) -> DataFrame:
    """Materialize deduplicated edges from the larger id (``node``) to the smaller (``lower``)."""
    endpoint_cols = ["one", "other"]
    valid_pairs = pairs.toDF(*endpoint_cols).filter(F.col("one") != F.col("other"))
    edges = valid_pairs.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    )
    return stored(edges.distinct(), "edges")


def _materialize_parents(edges: DataFrame) -> DataFrame:
    """Materialize the smallest neighbour and total degree of each node with a smaller neighbour."""
    endpoints = edges.union(edges.select("lower", F.lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"), F.count("*").alias("n_edges")
    )
    return stored(nodes.dropna(), "parents")
