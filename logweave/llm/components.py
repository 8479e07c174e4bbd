"""Connected components of a link table, by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that ``links`` (bigint ``a, b``) joins to a smaller one.

    ``root`` is the smallest node that can be reached; a node without a row is
    its own root.  Each pass first ties the larger neighbours of every node to
    its smallest neighbour, then the smaller ones, which at least halves long
    chains.  It ends when a pass changes nothing.  Every pass is written to the
    checkpoint folder, so lost executors repeat one pass at most.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if not state[0] or tuple(state) == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = tuple(state)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = cut_lineage(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
