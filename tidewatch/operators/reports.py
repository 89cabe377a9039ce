"""Dashboard data steps and corpus summaries, each returning a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.time import utc_date
from tidewatch.operators.vocabulary import row_number_within


def available_languages(docs: DataFrame) -> DataFrame:
    """Distinct stored language values, NULL shown as ``unknown``, with row counts."""
    lang = F.coalesce(F.col("language"), F.lit("unknown"))
    return docs.groupBy(lang.alias("language")).agg(F.count(F.lit(1)).alias("n_docs"))


def browse_documents(docs: DataFrame, language: str = "en") -> DataFrame:
    """Texts and comma-joined stored tokens of one language (``unknown`` also finds NULL)."""
    lang = F.coalesce(F.col("language"), F.lit("unknown"))
    return docs.where(lang == language).select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.array_join("cleaned_tokens", ", "), F.lit("")).alias("tokens"))


def topic_table(topics: DataFrame) -> DataFrame:
    """Each topic with its stored keywords joined by ``, `` (NULL and [] give '')."""
    return topics.select("run_id", "topic_id",
                         F.coalesce(F.array_join("keywords", ", "), F.lit("")).alias("keywords"))


def topic_word_weights(topics: DataFrame) -> DataFrame:
    """Word-cloud weights: occurrences of each distinct keyword over those of the most
    frequent keyword of the same topic. Topics without keywords are skipped."""
    words = (topics.where(F.size("keywords") > 0)
             .select("run_id", "topic_id", F.explode("keywords").alias("word"))
             .where(F.col("word").isNotNull())
             .groupBy("run_id", "topic_id", "word").agg(F.count(F.lit(1)).alias("n")))
    top = F.max("n").over(Window.partitionBy("run_id", "topic_id"))
    return words.select("run_id", "topic_id", "word", (F.col("n") / top).alias("weight"))


def drift_label(flag) -> F.Column:
    return F.when(flag, "Yes").otherwise("No")


def drift_report(scores: DataFrame) -> DataFrame:
    """Every stored score with a Yes/No label from the stored flag; nothing de-duplicated."""
    return scores.select("score_id", "topic_id_1", "topic_id_2", "similarity_score",
                         drift_label(F.col("drift_detected")).alias("drift_label"), "scored_at")


def drift_flag_counts(scores: DataFrame) -> DataFrame:
    """Rows per (first topic id, drift label): the bars of the drift chart."""
    return (scores.groupBy("topic_id_1", drift_label(F.col("drift_detected")).alias("drift_label"))
            .agg(F.count(F.lit(1)).alias("n")))


def scored_pairs(scores: DataFrame) -> DataFrame:
    """Distinct stored (topic_id_1, topic_id_2) pairs with their number of scores."""
    return scores.groupBy("topic_id_1", "topic_id_2").agg(F.count(F.lit(1)).alias("n_scores"))


def drift_trend(scores: DataFrame, id_1: int = 0, id_2: int = 1) -> DataFrame:
    """Score history of one ordered pair, numbered by time then score id."""
    series = scores.where((F.col("topic_id_1") == id_1) & (F.col("topic_id_2") == id_2)
                          & F.col("scored_at").isNotNull())
    # A hot pair can hold a large share of all scores, so the series is numbered with a
    # range-partitioned row number rather than in one task.
    numbered = row_number_within(series.select("score_id", "scored_at", "similarity_score",
                                               "topic_id_1", "topic_id_2"),
                                 ["topic_id_1", "topic_id_2"], [F.col("scored_at"), F.col("score_id")], "seq")
    return numbered.select("score_id", F.col("seq").cast("int").alias("seq"), "scored_at", "similarity_score")


def with_date(docs: DataFrame, ts_col: str = "ts") -> DataFrame:
    return docs.withColumn("date", utc_date(F.col(ts_col)))


def distinct_dates(docs: DataFrame) -> DataFrame:
    """Dates that have documents, with their row counts."""
    dated = with_date(docs).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(F.count(F.lit(1)).alias("n_docs"))


def documents_on_date(docs: DataFrame, day: str = "2024-03-15") -> DataFrame:
    """Documents whose UTC ingestion date equals ``day``; unparseable times never match.

    Both stored time forms begin with the date, a prefix that Parquet can filter by.
    """
    return with_date(docs.where(F.col("ts").startswith(day))).where(F.col("date") == F.lit(day).cast("date")).select("doc_id", "date")


def ingest_volume_daily(docs: DataFrame) -> DataFrame:
    """Rows, distinct texts and English rows per (source, date); NULL date is its own group.

    Texts are compared by their SHA-256 digest, so the distinct count shuffles 32 bytes per
    row instead of whole articles.
    """
    return (with_date(docs).groupBy("source", "date")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.count_distinct(F.sha2("text", 256)).alias("n_texts"),
                 F.sum(F.when(F.col("language") == "en", 1).otherwise(0)).cast("bigint").alias("n_english")))


def eligible_groups(lemma_tokens: DataFrame, dated_docs: DataFrame, min_docs: int = 2,
                    languages: Sequence[str] = ("en", "hi", "ta")) -> DataFrame:
    """Language groups counted by non-empty lemma-profile documents, and day groups counted by
    all rows of the date; groups with at least ``min_docs`` are returned."""
    by_language = (lemma_tokens.where(F.col("language").isin(list(languages)) & (F.size("tokens") > 0))
                   .groupBy(F.col("language").alias("group_value"))
                   .agg(F.count(F.lit(1)).alias("n_docs"))
                   .withColumn("group_kind", F.lit("language")))
    by_day = (dated_docs.where(F.col("date").isNotNull())
              .groupBy(F.date_format("date", "yyyy-MM-dd").alias("group_value"))
              .agg(F.count(F.lit(1)).alias("n_docs"))
              .withColumn("group_kind", F.lit("day")))
    return (by_language.unionByName(by_day).where(F.col("n_docs") >= min_docs)
            .select("group_kind", "group_value", "n_docs"))
