"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked id: ``(id, component)``.

    ``links`` has columns ``a`` and ``b``. Each round points every node's larger
    neighbours at its smallest one, then does the same with its smaller
    neighbours, until every link leads straight to its component's smallest id.
    The number of rounds grows with the logarithm of the longest path. Links
    stay in Spark; each round is checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        # Both steps keep the components, so equal counts and sums mean that nothing moved.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
