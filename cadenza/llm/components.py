"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Every node ``a`` with the smallest node among itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the links (``a``, ``b``) with the smallest node it can reach.

    Alternates two star operations until nothing changes: every node first hangs its
    larger neighbours below its smallest neighbour, then itself and its smaller
    neighbours. The number of rounds grows with the logarithm of the longest path, and
    the links never become more. The smallest neighbours are stored before they are
    joined back, so that a node with very many links is split over tasks.

    Returns ``node`` and ``component``. Loops and repeated links are allowed and links
    with a null end are ignored; a node without a link to another one is not returned.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = (both.join(saved(_lowest(both)), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        links = saved(links)
        low = saved(_lowest(links))
        links = saved(links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
