"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for each node of a link other than its root.

    ``links`` has ``a`` and ``b``.  Alternates the large-star and small-star
    operations: each hangs a node's neighbours on the smallest of them, until
    every component is a star around its root.  Every round is a grouping and a
    join on nodes, so no component is ever held by one task.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    pairs, state = stored(pairs.distinct(), "component-links"), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        small = joined.select("a", F.col("root").alias("b")).union(joined.where("b <> root").select("b", "root"))
        pairs = stored(small.distinct(), "component-links")
        last, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
