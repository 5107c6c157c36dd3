"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links``.

    ``links`` has two columns of one orderable type, an undirected link a row. Returns ``node``
    and ``component``; nodes without links do not occur. Each round hangs every node's larger
    neighbours on its smallest neighbour, then its smaller ones likewise, until the links
    form stars. A round is an aggregation and a join by node, so a node with very many links is
    reduced before the shuffle and split by adaptive execution in the join, which merges sorted rows
    so that no links are gathered in Spark's driver; the number of rounds grows with the logarithm
    of the longest path. Links with a null end, links of a
    node with itself and repeated links have no effect.
    """
    edges = links.toDF("u", "v").filter("u <> v")
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u")
        edges = small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").filter("u <> v").distinct()
        edges = stored(edges, "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(xxhash64(u, v) % 1000003)")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
