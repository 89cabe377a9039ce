"""Bounded replays of the streaming jobs over a folder of stored tables.

Each job reads its table as a stream, processes everything that has landed and stops, then returns
what its sink holds. Checkpoints and sinks live under the session's checkpoint folder, keyed by
job and input, so a rerun takes in what was added instead of repeating.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import drift as drift_ops
from tidewatch.plans.common import stop, table
from tidewatch.sources import store
from tidewatch.streaming import ingest, monitor, repeats, retrain
from tidewatch.streaming.sources import replay_folder, table_source

DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DOCUMENT_COLUMNS = ["response_id", "position", "doc_id", "text", "language", "ts", "cleaned_tokens"]


def feed_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Bounded replay of continuous feed ingestion; returns the documents its sink holds."""
    folder = replay_folder(spark, "feed_ingest_stream", tables, "feed_responses")
    source, pattern = table_source(spark, tables, "feed_responses")
    ingest.await_all(ingest.stream_articles(spark, source, f"{folder}/documents", f"{folder}/checkpoint", every=None,
                                            pattern=pattern, outcomes=f"{folder}/outcomes"))
    return ingest.ingested_documents(spark, f"{folder}/documents").select(*DOCUMENT_COLUMNS)


def headline_ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Bounded replay of continuous headline ingestion with letters-profile tokens."""
    folder = replay_folder(spark, "headline_ingest_stream", tables, "feed_responses")
    source, pattern = table_source(spark, tables, "feed_responses")
    ingest.stream_headlines(spark, source, f"{folder}/documents", f"{folder}/checkpoint", stop(spark, tables, "letters"),
                            every=None, pattern=pattern).awaitTermination()
    return ingest.ingested_documents(spark, f"{folder}/documents").select(
        "response_id", "position", "text", "language", "ts", "cleaned_tokens")


def drift_anomaly_stream(spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                         threshold: float = 0.7) -> DataFrame:
    """Bounded replay of drift-score monitoring against a fixed baseline; returns the
    anomalies emitted."""
    folder = replay_folder(spark, "drift_anomaly_stream", tables, "drift_scores")
    source, pattern = table_source(spark, tables, "drift_scores")
    baseline = store.read_latest(spark, f"{folder}/baseline")
    if baseline is None:
        store.write_version(drift_ops.anomaly_baseline(table(spark, tables, "drift_scores"), cutoff),
                            f"{folder}/baseline")
        baseline = store.read_latest(spark, f"{folder}/baseline")
    query = monitor.stream_anomalies(spark, source, baseline, f"{folder}/anomalies", f"{folder}/checkpoint",
                                     cutoff, threshold, every=None, pattern=pattern)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/anomalies").select(
        "score_id", "topic_id_1", "topic_id_2", "similarity_score", "baseline_mean", "baseline_std", "deviation")


def topic_retrain_stream(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Bounded replay of the retraining stream; returns the topics it published last."""
    folder = replay_folder(spark, "topic_retrain_stream", tables, "articles")
    source, pattern = table_source(spark, tables, "articles")
    query = retrain.stream_retrain(spark, source, f"{folder}/history", f"{folder}/topics", f"{folder}/checkpoint",
                                   retrain.refit_keywords(k), every=None, pattern=pattern)
    query.awaitTermination()
    published = store.read_latest(spark, f"{folder}/topics")
    return published.select("topic_id", "keywords").orderBy(F.col("topic_id"))


def repeat_article_filter_stream(spark: SparkSession, tables: str) -> DataFrame:
    """First sightings of feed articles: an article seen again within 24 hours is dropped."""
    folder = replay_folder(spark, "repeat_article_filter_stream", tables, "feed_responses")
    source, pattern = table_source(spark, tables, "feed_responses")
    repeats.stream_occurrences(spark, source, f"{folder}/occurrences", f"{folder}/checkpoint",
                               every=None, pattern=pattern).awaitTermination()
    return repeats.first_sightings(repeats.recorded_occurrences(spark, f"{folder}/occurrences"))
