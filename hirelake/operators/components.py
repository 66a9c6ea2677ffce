"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.runtime import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node that it hangs together with through links.

    ``links`` has the columns ``a`` and ``b``, in any order and repeated or not; links of a
    node with itself count for nothing.  Roots themselves are not listed.  Each turn first points
    every node's higher neighbours to the lowest node around, then its lower ones, until all
    links lead to a root; the turns grow with the logarithm of the longest chain, and
    no more than the links of one turn are kept.
    """
    links = reliable_checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        up = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
              .where("a <> b").distinct())
        nearest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(nearest, "a").select(F.inline(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        links = reliable_checkpoint(down.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
