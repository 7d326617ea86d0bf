"""Connected components of a table of links, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, so a node with very many links is reduced before
the shuffle.  Each round is written, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.spool import Spool


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself.

    Large star: of both directions, the neighbours above the node; small star: those below it
    and the node itself.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = both.join(least, "a")
    if large:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, spool: Spool, name: str) -> DataFrame:
    """``(a, b)`` links between long ids -> ``(node, component)`` for every linked node.

    ``component`` is the smallest id of the component.  Nodes without links do not appear;
    links of a node with itself and repeated links are harmless; no links give no rows.
    """
    edges = spool.write(edges.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{name}-0")
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                        F.count_distinct("a")).first()
        # A forest of stars: every node has one link, and a further round changes nothing.
        if now[0] == 0 or (state == now and now[0] == now[2]):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, step = now, step + 1
        edges = spool.write(_star(_star(edges, large=True), large=False), f"{name}-{step}")
        spool.drop(f"{name}-{step - 1}")
