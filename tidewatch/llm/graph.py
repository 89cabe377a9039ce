"""Connected components of a link table, computed with joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stage


def _rehung(pairs: DataFrame) -> DataFrame:
    """One round: hang every node's higher neighbours, then its lower ones, on the lowest of them.

    Minimums combine before the shuffle and adaptive execution may split the joins, so a node
    with very many neighbours doesn't burden one task.
    """
    both = pairs.select("high", "low").union(pairs.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
    upper = (both.where("other > node").join(lowest, "node")
             .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct())
    lowest = upper.groupBy("high").agg(F.min("low").alias("lowest"))
    lower = upper.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return lower.union(lowest.select("high", "lowest")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (two columns of ids) with the smallest id it is linked to.

    Returns (id, component), one row per node, the smallest ones included. Null ids and links of a
    node with itself are ignored. The number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = stage(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    mark = None
    while True:
        seen = pairs.select(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        pairs = stage(_rehung(pairs), "links")
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())
