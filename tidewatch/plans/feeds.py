"""Jobs over landed feed replies: parsing, outcome report and batch ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.common import table
from tidewatch.session import job_folder
from tidewatch.sources import feed, store

DOCUMENT_COLUMNS = ["response_id", "position", "doc_id", "text", "language", "ts", "cleaned_tokens"]


def parse_feed_articles(spark: SparkSession, tables: str) -> DataFrame:
    """One row per article of each landed reply, in array order; malformed replies yield
    none."""
    return feed.parse_feed(table(spark, tables, "feed_responses")).select(
        "response_id", "position", "title", "description", "fetched_at")


def article_text(spark: SparkSession, tables: str) -> DataFrame:
    """Document text of each feed article: title, a space, description; blank texts dropped."""
    return feed.article_text(feed.parse_feed(table(spark, tables, "feed_responses"))) \
        .select("response_id", "position", "text")


def headline_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each feed article's title as its document text; absent or empty titles dropped."""
    return feed.headline_text(feed.parse_feed(table(spark, tables, "feed_responses"))) \
        .select("response_id", "position", "text")


def feed_error_report(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome of every landed poll (ok, empty, error, malformed) with its article count."""
    return feed.reply_outcomes(table(spark, tables, "feed_responses"))


def feed_documents(responses: DataFrame) -> DataFrame:
    """Stored English documents (title + description) from landed replies."""
    return feed.stamp_documents(feed.article_text(feed.parse_feed(responses))).select(*DOCUMENT_COLUMNS)


def feed_ingest_batch(spark: SparkSession, tables: str, document_store: str | None = None) -> DataFrame:
    """Ingest landed replies into the document store, partitioned by language and date.

    The outcome of every poll is written beside the store, so failed and malformed replies
    are visible without stopping the job. Documents already in the store (same reply and position) are not
    appended again, so rerunning on the same input adds nothing.
    """
    folder = job_folder(spark, "feed_ingest_batch", tables)
    document_store = document_store or folder + "/documents"
    responses = table(spark, tables, "feed_responses")
    store.write_version(feed.reply_outcomes(responses), folder + "/outcomes")
    docs = feed_documents(responses)
    store.append_new_rows(feed.with_store_partition(docs), document_store, ["response_id", "position"], ["language", "date"])
    return docs
