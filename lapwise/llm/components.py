"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, root), for every node but the roots themselves.

    ``edges`` has the columns ``a`` and ``b``.  Two steps take turns until nothing changes: every node
    hangs its larger neighbours, then its smaller ones, on the smallest node that it sees.  The number of
    turns grows with the logarithm of the longest path, and no node's neighbours meet in one row.
    Loops and repeated edges are ignored, null ends too; an empty table has no components.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = stored(small.select("e.*").where("a <> b").distinct(), "edges")
        before, mark = mark, tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
