"""Drop feed articles already seen in the previous 24 hours.

An article (same title and description, NULL equal to NULL) at fetch time t is dropped when
another occurrence has a fetch time in [t - 24h, t), or the same t and a smaller
(response_id, position). Replies may land days after they were fetched and then change what counts
as seen, so the stream only records occurrences, partitioned by fetch date, and the decision is
made when they are read.

Of all occurrences of an article within one day only the first can stay, and whether it does
depends on the last one of the day before. So one row per article and day decides, and an article
that fills the feed is counted down to that before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch import schemas
from tidewatch.functions.time import date_of_instant
from tidewatch.sources import feed
from tidewatch.streaming.ingest import ingest_replies, ingested
from tidewatch.streaming.sources import landed_files


def article_occurrences(replies: DataFrame) -> DataFrame:
    """Articles of replies with a fetch time."""
    articles = feed.article_text(feed.parse_feed(replies.where(F.col("fetched_at").isNotNull()), dedupe=False))
    return articles.withColumn("fetched_date", date_of_instant(F.col("fetched_at"))).select(*schemas.ARTICLE_OCCURRENCE.names)


def stream_occurrences(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       every: str | None = "30 seconds", pattern: str | None = None) -> StreamingQuery:
    """Record each article of each landed reply once."""
    replies = landed_files(spark, source, schemas.FEED_RESPONSES, pattern)
    return ingest_replies(replies, sink, checkpoint, every, article_occurrences, ["fetched_date"])


def first_sightings(occurrences: DataFrame) -> DataFrame:
    """The occurrences not preceded by another of the same article within 24 hours.

    To decide some days only, pass the occurrences of those days and of the day before each.
    """
    article = ["title", "description"]
    days = occurrences.groupBy(*article, "fetched_date").agg(
        F.min(F.struct("fetched_at", "response_id", "position", "text")).alias("first"), F.max("fetched_at").alias("last_at"))
    before = F.lag("last_at").over(Window.partitionBy(*article).orderBy("fetched_date"))
    decided = days.withColumn("before", before)
    fresh = F.col("before").isNull() | (F.col("before") < F.col("first.fetched_at") - F.expr("INTERVAL 24 HOURS"))
    return decided.where(fresh).select("first.response_id", "first.position", "first.text", "first.fetched_at")


def recorded_occurrences(spark: SparkSession, sink: str) -> DataFrame:
    return ingested(spark, sink, schemas.ARTICLE_OCCURRENCE)
