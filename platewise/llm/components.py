"""Connected components of a large graph by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.sources.store import store_and_read


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node ``a`` below the least node near it.

    The least neighbour is a partial aggregate and the edges meet it in a plain
    join, so Spark can split a node that has very many neighbours.  The hint keeps
    that table, which grows with the graph, from being broadcast.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = edges.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b"), F.col("a").alias("via"))
    if larger_only:
        moved = moved.where("a > via")
    else:
        moved = moved.select("a", "b").union(least.select("a", F.col("root").alias("b")))
    return moved.where("a > b").select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it can reach, for every node of ``edges``.

    ``edges`` has two columns of one type; direction, repeats, loops and nulls do not
    matter.  Each pass is written to the shared folder, and the number of
    passes grows with the logarithm of the longest chain.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs, before = store_and_read(pairs, name="links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        pairs = store_and_read(_stars(_stars(both, True), False), name="links")
