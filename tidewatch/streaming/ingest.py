"""Continuous ingestion of landed feed replies into the document store.

A reply may land twice, and at any time. Which replies are in the store is kept as a table beside
it, partitioned by landing date; copies of a reply share their landing time, so a micro-batch is
compared with the dates that it touches, and no reply is ever too late. A batch writes its rows
first, under an attempt id, and its replies last. Rows of attempts that have no replies there were
left by a batch that was interrupted; readers pass them over, and the batch simply runs again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructType

from tidewatch import schemas
from tidewatch.functions import text as tx
from tidewatch.functions.time import date_of_instant
from tidewatch.sources import feed
from tidewatch.sources.store import path_exists
from tidewatch.streaming.sources import landed_files, trigger_args

STORE_PARTITIONS = ["language", "date"]


def ledger_path(sink: str) -> str:
    """Where the replies of a sink are listed: readers of the sink itself skip hidden folders."""
    return f"{sink.rstrip('/')}/_replies"


def unseen_replies(batch: DataFrame, ledger: str) -> DataFrame:
    """The batch's replies, once each, that the ledger doesn't list yet."""
    spark = batch.sparkSession
    replies = batch.dropDuplicates(["response_id"]).withColumn("landed_date", date_of_instant(F.col("landed_at")))
    if not path_exists(spark, ledger):
        return replies
    days = [r.landed_date for r in replies.select("landed_date").distinct().collect()]
    seen = spark.read.parquet(ledger).where(F.col("landed_date").isin(days)).select("landed_date", "response_id")
    return replies.join(seen, ["landed_date", "response_id"], "left_anti")


def ingest_replies(replies: DataFrame, sink: str, checkpoint: str, every: str | None,
                   rows_of: Callable[[DataFrame], DataFrame], partition_by: Sequence[str], outcomes: str | None = None) -> StreamingQuery:
    """Append ``rows_of`` each new reply to ``sink`` exactly once, whatever is interrupted."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_replies(batch, ledger_path(sink)).persist()
        try:
            if fresh.isEmpty():
                return
            attempt = F.lit(uuid.uuid4().hex).alias("attempt")
            rows_of(fresh).select("*", attempt).write.mode("append").partitionBy(*partition_by, "attempt").parquet(sink)
            if outcomes:
                feed.reply_outcomes(fresh, dedupe=False).select("*", attempt).write.mode("append").partitionBy("attempt").parquet(outcomes)
            fresh.select("response_id", "landed_date", attempt).write.mode("append").partitionBy("landed_date").parquet(ledger_path(sink))
        finally:
            fresh.unpersist()

    return (replies.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(every)).start())


def ingested(spark: SparkSession, sink: str, schema: StructType, folder: str | None = None) -> DataFrame:
    """The rows of ``sink`` (or of its outcomes ``folder``) whose batches were completed."""
    schema = StructType([*schema.fields]).add("attempt", StringType())
    if not path_exists(spark, ledger_path(sink)) or not path_exists(spark, folder or sink):
        return spark.createDataFrame([], schema).drop("attempt")
    completed = spark.read.parquet(ledger_path(sink)).select("attempt").distinct()
    return spark.read.schema(schema).parquet(folder or sink).join(completed, "attempt", "left_semi").drop("attempt")


def ingested_documents(spark: SparkSession, document_store: str) -> DataFrame:
    return ingested(spark, document_store, StructType([*schemas.STORED_DOCUMENT.fields]).add("date", DateType()))


def article_documents(replies: DataFrame) -> DataFrame:
    """Title + description documents of parsed replies, with the store's partition columns."""
    docs = feed.stamp_documents(feed.article_text(feed.parse_feed(replies, dedupe=False)))
    return feed.with_store_partition(docs)


def headline_documents(replies: DataFrame, stop: Sequence[str]) -> DataFrame:
    """Headline documents tokenized with the letters profile, time cut to the second."""
    headlines = feed.headline_text(feed.parse_feed(replies, dedupe=False))
    docs = feed.stamp_documents(headlines, truncate_to_second=True)
    docs = docs.withColumn("cleaned_tokens", tx.without_words(tx.letter_runs(F.col("text")), stop))
    return feed.with_store_partition(docs)


def stream_articles(spark: SparkSession, source: str, document_store: str, checkpoint: str,
                    every: str | None = "30 seconds", pattern: str | None = None,
                    outcomes: str | None = None) -> list[StreamingQuery]:
    """Ingest title + description documents continuously; also report poll outcomes when
    ``outcomes`` names a folder."""
    replies = landed_files(spark, source, schemas.FEED_RESPONSES, pattern)
    return [ingest_replies(replies, document_store, checkpoint, every, article_documents, STORE_PARTITIONS, outcomes)]


def stream_headlines(spark: SparkSession, source: str, document_store: str, checkpoint: str, stop: Sequence[str],
                     every: str | None = "60 seconds", pattern: str | None = None) -> StreamingQuery:
    """Ingest tokenized headlines continuously."""
    replies = landed_files(spark, source, schemas.FEED_RESPONSES, pattern)
    return ingest_replies(replies, document_store, checkpoint, every, lambda new: headline_documents(new, stop), STORE_PARTITIONS)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
