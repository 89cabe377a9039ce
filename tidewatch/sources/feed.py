"""Landed feed replies: parse, classify outcomes, and turn articles into documents.

The polling client is replaced by whatever lands the raw replies (one row per poll with its
JSON body). Parsing reads the declared fields and never fails the job: a truncated body is
reported as malformed, not raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.functions.keys import article_doc_id
from tidewatch.functions.text import is_blank
from tidewatch.functions.time import date_of_instant


def unique_replies(responses: DataFrame) -> DataFrame:
    """One row per landed poll: copies sharing a response_id are identical."""
    return responses.dropDuplicates(["response_id"])


# Only what the JSON standard allows. Keys may be repeated; the last one counts.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_complete_json(body: Column) -> Column:
    """Whether ``body`` is exactly one JSON value.

    The parser stops after the first value. Text after it can't pass unnoticed both in an array,
    which would end early or hold more than one item, and in an object.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)
    named = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "body string, wrong string", STRICT | {"columnNameOfCorruptRecord": "wrong"})
    return F.coalesce((F.size(listed) == 1) & named["wrong"].isNull(), F.lit(False))


def parse_replies(responses: DataFrame) -> DataFrame:
    """Adds ``complete`` (the whole body is one JSON value), ``status`` and ``articles``, an array
    with the title and description of every element; NULL unless ``articles`` is an array.

    Titles and descriptions that aren't strings, such as numbers, keep their JSON text.
    """
    complete = responses.withColumn("complete", is_complete_json(F.col("body")))
    parsed = complete.withColumn("reply", F.when(F.col("complete"), F.from_json("body", "status string, articles array<string>", STRICT)))
    articles = F.transform("reply.articles", lambda element: F.from_json(element, schemas.FEED_ARTICLE, STRICT))
    return parsed.select(*responses.columns, "complete", F.col("reply.status").alias("status"), articles.alias("articles"))


def reply_outcomes(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Outcome of each poll: malformed, error, empty or ok, with its article count."""
    parsed = parse_replies(unique_replies(responses) if dedupe else responses)
    outcome = (F.when(~F.col("complete"), "malformed")
               .when(F.coalesce(F.col("status") != "ok", F.lit(True)), "error")
               .when(F.coalesce(F.size("articles"), F.lit(0)) <= 0, "empty")
               .otherwise("ok"))
    return parsed.select("response_id", "landed_at", "source", outcome.alias("outcome"),
                         F.when(outcome == "ok", F.size("articles")).otherwise(0).cast("int").alias("n_articles"))


def parse_feed(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per article element, in array order, with its reply's times."""
    replies = unique_replies(responses) if dedupe else responses
    parsed = parse_replies(replies)
    return parsed.select("response_id", "fetched_at", "landed_at", "source",
                         F.posexplode("articles").alias("position", "article")).select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.col("article.title").alias("title"), F.col("article.description").alias("description"),
        "fetched_at", "landed_at", "source")


def article_text(articles: DataFrame) -> DataFrame:
    """Title, one space, description (NULL read as ''), dropping texts that are only white
    space; nothing else is trimmed."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    return articles.withColumn("text", text).where(~is_blank(F.col("text")))


def headline_text(articles: DataFrame) -> DataFrame:
    """The title as text, dropping NULL or empty titles; white-space titles are kept."""
    return articles.where(F.col("title").isNotNull() & (F.length("title") > 0)).withColumn("text", F.col("title"))


def stamp_documents(articles: DataFrame, language: str = "en", truncate_to_second: bool = False) -> DataFrame:
    """Document rows of the store: a constant language, the fetch time (else landing time),
    no tokens yet, and an id stable across re-ingestion."""
    ts = F.coalesce("fetched_at", "landed_at")
    if truncate_to_second:
        ts = F.date_trunc("second", ts)
    return articles.select(
        "response_id", "position", article_doc_id(F.col("response_id"), F.col("position")).alias("doc_id"),
        "text", F.lit(language).alias("language"), ts.alias("ts"),
        F.lit(None).cast("array<string>").alias("cleaned_tokens"))


def with_store_partition(docs: DataFrame) -> DataFrame:
    """Adds the UTC ``date`` the document store is partitioned by (with ``language``)."""
    return docs.withColumn("date", date_of_instant(F.col("ts")))
