"""Topics followed through all versions of a topic table, whose ids are arbitrary after each refit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.drift import drift_between_versions


def follow_links(links: DataFrame) -> DataFrame:
    """The first link's origin of every chain, and each node's distance from it.

    ``links`` has a row per ``node``: the node ``before`` it, or null where a chain starts. Chains may
    branch. Each round doubles the distance that nodes look back, so chains of n nodes take about log2(n)
    rounds. Nodes that have found their origin rest; the others look at different nodes each, so an
    origin with very many followers burdens no task.
    """
    found = F.col("before").isNull()
    steps = links.select("node", F.coalesce("before", "node").alias("origin"), F.when(found, 0).otherwise(1).alias("distance"), found.alias("found")).checkpoint()
    while not steps.where("NOT found").isEmpty():
        ahead = steps.select(F.col("node").alias("origin"), F.col("origin").alias("further"), F.col("distance").alias("more"), F.col("found").alias("arrived"))
        moved = steps.where("NOT found").join(ahead, "origin").select(
            "node", F.col("further").alias("origin"), (F.col("distance") + F.col("more")).alias("distance"), F.col("arrived").alias("found"))
        steps = steps.where("found").union(moved).checkpoint()
    return steps.select("node", "origin", "distance")


def topic_threads(versions: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Which thread each topic of each published version continues, and since how many versions.

    A topic continues the thread of its match in the version before if the two are similar enough, else
    it starts one. A thread is named by the version and topic that started it.
    """
    continued = drift_between_versions(versions, threshold).where("NOT drift_detected").select(
        "version_id", "topic_id", F.struct(F.col("prev_version_id").alias("version_id"), F.col("matched_topic_id").alias("topic_id")).alias("before"))
    topics = versions.select("version_id", "topic_id").distinct()
    links = topics.join(continued, ["version_id", "topic_id"], "left").select(F.struct("version_id", "topic_id").alias("node"), "before")
    return follow_links(links).select("node.version_id", "node.topic_id", F.col("origin.version_id").alias("thread_version_id"),
                                      F.col("origin.topic_id").alias("thread_topic_id"), F.col("distance").alias("age"))
