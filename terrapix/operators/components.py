"""Connected components of a graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few joins and aggregations over the edges, the number of rounds grows with
the logarithm of the component size rather than its diameter, and no
component is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapix.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    """Cut lineage between rounds with a reliable checkpoint in the session's checkpoint folder."""
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from larger to smaller node
    d = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    j = d.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v")) \
           .union(m.select("u", F.col("m").alias("v")))
    return out.distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points at one root only and no root points at another node."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node in ``edges`` (columns u, v of long ids); root is the smallest id.

    Nodes without edges are not in the output; callers add them as their own roots.
    """
    checkpoint_root(edges.sparkSession)
    u, v = F.col("u").cast("long"), F.col("v").cast("long")
    e = _cut(edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct())
    while not _all_stars(e):
        e = _cut(_small_star(_large_star(e)))
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
