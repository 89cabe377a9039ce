"""Jobs over published topics and the topic-model fits."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.time import date_of_instant, parse_utc_timestamp, start_of_date, utc_date
from tidewatch.operators import drift as drift_ops
from tidewatch.operators import evidence, lda
from tidewatch.operators import preprocess as pp
from tidewatch.operators import reports, threads
from tidewatch.operators import topics as topic_ops
from tidewatch.operators import vocabulary as vocab
from tidewatch.plans.common import articles, lemma, stop, table
from tidewatch.session import checkpoint_root, job_folder
from tidewatch.sources import store

UTC = dt.timezone.utc
DEFAULT_SCORING_TIME = dt.datetime(2024, 5, 1, tzinfo=UTC)


def published_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (run_id, topic_id) rows of the published topic sets."""
    return drift_ops.distinct_topics(table(spark, tables, "topic_sets"))


def topic_table(spark: SparkSession, tables: str) -> DataFrame:
    """Published topics with their keywords joined by commas, for the dashboard's topic
    table."""
    return reports.topic_table(published_topics(spark, tables))


def topic_word_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Word-cloud weights of each published topic, scaled to its most frequent keyword."""
    return reports.topic_word_weights(published_topics(spark, tables))


def topic_keywords(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The ``n`` heaviest keywords of each published topic, in weight order."""
    return topic_ops.topic_keywords(published_topics(spark, tables), n)


def format_topics(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Published topics rendered as weighted words, ``0.045*"word" + ...``."""
    return topic_ops.format_topics(published_topics(spark, tables), n)


def topic_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Unit-length keyword TF-IDF vectors of published topics, fitted per model run."""
    return drift_ops.topic_tfidf(published_topics(spark, tables), ["run_id"], ["topic_id"])


def topic_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every unordered topic pair within each model run: the frame drift is scored on."""
    return drift_ops.topic_pairs(published_topics(spark, tables))


def topic_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Keyword cosine similarity of every topic pair of each run, zero where no word is
    shared."""
    return drift_ops.topic_similarity(published_topics(spark, tables))


def detect_drift(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Pairs flagged as drift when their similarity is below ``threshold``, scores rounded
    to four places."""
    return drift_ops.detect_drift(topic_similarity(spark, tables), threshold)


def run_drift_summary(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Per published model run: its scope, language and day, topic and pair counts, pairs
    flagged as drift, and the mean and lowest pair similarity (NULL for a one-topic run)."""
    topics = published_topics(spark, tables)
    # A run's rows should agree on scope, language and day; where one is missing or they
    # disagree, the largest non-NULL value is taken so the answer is deterministic.
    runs = topics.groupBy("run_id").agg(F.max("scope").alias("scope"), F.max("language").alias("language"),
                                        F.max("period_date").alias("period_date"),
                                        F.count(F.lit(1)).alias("n_topics"))
    pairs = (drift_ops.topic_similarity(topics).groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("n_pairs"),
                  F.sum(F.when(F.col("similarity") < threshold, 1).otherwise(0)).alias("n_drift"),
                  F.avg("similarity").alias("mean_similarity"), F.min("similarity").alias("min_similarity")))
    return (runs.join(pairs, "run_id", "left")
            .select("run_id", "scope", "language", "period_date", "n_topics",
                    F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                    F.coalesce("n_drift", F.lit(0)).cast("bigint").alias("n_drift"),
                    "mean_similarity", "min_similarity"))


def topic_drift_scoring(spark: SparkSession, tables: str, run_ts: dt.datetime = DEFAULT_SCORING_TIME,
                        history: str | None = None, threshold: float = 0.7) -> DataFrame:
    """Score every run, stamp the whole job with one time and append to the score history.
    Every run of the job appends again; the rows of this run are returned."""
    history = history or job_folder(spark, "topic_drift_scoring", tables) + "/drift_scores"
    run = store.new_run_id()
    scored = (detect_drift(spark, tables, threshold)
              .withColumn("timestamp", F.lit(run_ts).cast("timestamp"))
              .withColumn("job_run", F.lit(run)))
    scored.write.mode("append").partitionBy("job_run").parquet(history)
    appended = spark.read.parquet(history).where(F.col("job_run") == run)
    return appended.select("run_id", "topic_id_1", "topic_id_2", "similarity_score", "drift_detected", "timestamp")


def scoped_topics(spark: SparkSession, tables: str, scope: str) -> DataFrame:
    """Distinct topics of one scope. Copies are identical, so filtering before the
    de-duplication is safe and lets the scan skip the other scopes."""
    return drift_ops.distinct_topics(table(spark, tables, "topic_sets").where(F.col("scope") == scope))


def drift_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's topics matched to the closest topics of the previous modelled day, with
    how far they moved."""
    return drift_ops.drift_over_time(scoped_topics(spark, tables, "day"))


def topic_lifecycle(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Each day's topic called persistent or emerging by how closely it matches the previous
    day."""
    return drift_ops.topic_lifecycle(scoped_topics(spark, tables, "day"), threshold)


def cross_language_overlap(spark: SparkSession, tables: str, min_overlap: float = 0.2) -> DataFrame:
    """Per-language topics called global or localized by keyword overlap with other
    languages' models of the same week."""
    return drift_ops.cross_language_overlap(scoped_topics(spark, tables, "language"), min_overlap)


def topic_coherence(spark: SparkSession, tables: str) -> DataFrame:
    """Each published topic rated by how often its words occur in the same articles, to tell
    meaningful topics from noise."""
    checkpoint_root(spark)
    return evidence.topic_coherence(table(spark, tables, "topic_sets"), articles(spark, tables, "text"))


def day_topic_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The three articles that best match each daily topic, to trace a drifting topic to its news."""
    days = table(spark, tables, "topic_sets").where((F.col("scope") == "day") & F.col("period_date").isNotNull())
    docs = articles(spark, tables, "text", "language", "ts").withColumn("date", utc_date(F.col("ts")))
    return evidence.topic_articles(days, docs)


# ---- topic-model fits ------------------------------------------------------------------

def bags_of(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw counts of every distinct token, the input of a fit over the full dictionary."""
    return vocab.term_frequencies(tokens, by).withColumnRenamed("tf", "weight")


def stored_english_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """English rows with stored tokens, as stored ([] documents included; NULL items dropped)."""
    docs = articles(spark, tables, "language", "cleaned_tokens")
    return (docs.where(pp.is_language("en") & F.col("cleaned_tokens").isNotNull())
            .select("doc_id", F.filter("cleaned_tokens", lambda t: t.isNotNull()).alias("tokens")))


def english_topic_refresh(spark: SparkSession, tables: str, target: str | None = None, k: int = 5,
                          passes: int = 10, seed: int = 42, restarts: int = 1) -> DataFrame:
    """Refit k English topics on all stored English tokens and publish them as a new version
    of the topic table (weights dropped); returns the published table.

    The fitted model is saved beside the version, so later jobs score documents under the
    current model instead of refitting one.
    """
    target = target or english_topics_root(spark, tables, k)
    model = lda.fit_topics(stored_english_tokens(spark, tables), k, (), passes, seed, restarts)
    folder = f"{target.rstrip('/')}/_models/{uuid.uuid4().hex}"
    model.weights.write.parquet(folder)
    published = lda.topic_words(model).select("topic_id", "keywords", F.lit(folder).alias("model_path"))
    _, path = store.write_version(published, target)
    return spark.read.parquet(path).select("topic_id", "keywords")


def english_topics_root(spark: SparkSession, tables: str, k: int = 5) -> str:
    """Where the English table of ``k`` topics and its models are published for these tables."""
    return job_folder(spark, "english_topic_refresh", tables) + f"/topics_{k}"


def current_english_model(spark: SparkSession, tables: str, k: int = 5) -> lda.TopicModel | None:
    """The model behind the latest published English table of ``k`` topics; published first (by
    a refresh) when there is none yet. None when there are no tokens to fit one on."""
    root = english_topics_root(spark, tables, k)
    latest = store.read_latest(spark, root)
    if latest is None:
        english_topic_refresh(spark, tables, root, k)
        latest = store.read_latest(spark, root)
    row = latest.select("model_path").first()
    return lda.TopicModel(spark.read.parquet(row.model_path), (), k) if row else None


def english_drift_slice(spark: SparkSession, tables: str, k: int = 5, threshold: float = 0.7,
                        restarts: int = 1) -> DataFrame:
    """Which topics of the English corpus have drifted apart? Letters-profile tokens, k topics,
    pairwise keyword similarity and drift flags."""
    docs = articles(spark, tables, "text", "language")
    tokens = store.stage(pp.preprocess_letters(docs, stop(spark, tables, "letters")), "tokens")
    model = lda.fit_topics(tokens, k, restarts=restarts)
    topics = lda.topic_words(model).withColumn("run_id", F.lit(0).cast("bigint"))
    scored = drift_ops.detect_drift(drift_ops.topic_similarity(topics), threshold)
    return scored.select("topic_id_1", "topic_id_2", "similarity_score", "drift_detected")


def language_tokens(spark: SparkSession, tables: str, min_docs: int = 2) -> tuple[DataFrame, DataFrame]:
    """Lemma-profile tokens of the languages with enough non-empty documents, and those languages with
    their number of documents (``total``)."""
    lexicon, exceptions = lemma(spark, tables)
    tokens = store.stage(pp.preprocess_lemma(articles(spark, tables, "text", "language"), stop(spark, tables, "letters"),
                                             lexicon, exceptions).where(F.size("tokens") > 0), "tokens")
    enough = tokens.groupBy("language").agg(F.count("*").alias("total")).where(F.col("total") >= min_docs)
    return tokens.join(F.broadcast(enough), "language", "left_semi"), enough


def language_topic_report(spark: SparkSession, tables: str, k: int = 3, min_docs: int = 2,
                          passes: int = 10, seed: int = 42, restarts: int = 1) -> DataFrame:
    """Three topics per language with enough non-empty lemma-profile documents, rendered as
    weighted words."""
    tokens, _ = language_tokens(spark, tables, min_docs)
    model = lda.fit_topics(tokens, k, ["language"], passes, seed, restarts)
    return lda.topic_words(model).select(
        "language", "topic_id", topic_ops.weighted_terms_text(F.col("keywords"), F.col("weights")).alias("formatted"))


def topic_count_choice(spark: SparkSession, tables: str, counts: Sequence[int] = (3, 4, 5), min_docs: int = 2,
                       passes: int = 10, seed: int = 42) -> DataFrame:
    """Topic models of every language with three, four and five topics, fitted side by side, and the
    number of topics whose words belong together best; the smallest of equally good ones."""
    tokens, languages = language_tokens(spark, tables, min_docs)
    model = lda.fit_topics(tokens, max(counts), ["language"], passes, seed, counts=counts)
    topics = lda.topic_words(model).select("language", "k", "topic_id", F.col("keywords").alias("words")).checkpoint()
    rated = evidence.word_coherence(topics, tokens.select("language", F.array_distinct("tokens").alias("words")), languages, ["language"])
    mean = F.coalesce(F.avg("coherence").over(Window.partitionBy("language", "k")), F.lit(-np.inf))
    best = F.max("mean").over(Window.partitionBy("language"))
    smallest = F.min(F.when(F.col("mean") >= F.col("best") - 1e-9, F.col("k"))).over(Window.partitionBy("language"))
    return rated.withColumn("mean", mean).withColumn("best", best).select(
        "language", "k", "topic_id", F.col("words").alias("keywords"), "coherence", (F.col("k") == smallest).alias("chosen"))


def corpus_tfidf_topics(spark: SparkSession, tables: str, k: int = 5, size: int = 1000,
                        max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Five topics over all languages mixed, on TF-IDF weights of the top spaces-profile terms."""
    docs = articles(spark, tables, "text", "language")
    tokens = docs.select("doc_id", pp.spaces_tokens(stop(spark, tables, "spaces")).alias("tokens"))
    return _tfidf_topics(tokens, [], k, size, 0, max_iter, seed)


def _tfidf_topics(tokens: DataFrame, by: list[str], k: int, size: int, min_docs: int, max_iter: int, seed: int) -> DataFrame:
    """Topics of the corpus or of each group on the TF-IDF weights of its own top terms, all groups fitted
    together. Groups with fewer than ``min_docs`` rows or without tokens are skipped."""
    tokens = store.stage(tokens, "tokens")
    n_docs = tokens.groupBy(*by).agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    top = vocab.top_terms(vocab.row_statistics(tokens, by), size, by)
    top = top.join(F.broadcast(n_docs), by) if by else top.crossJoin(n_docs)
    scaled = top.select(*by, "term", F.log((F.col("n_docs") + 1) / (F.col("doc_freq") + 1)).alias("scale")).checkpoint()
    model = lda.fit_topics(tokens, k, by, max_iter, seed, vocabulary=scaled)
    return lda.topic_words(model).select(*by, "topic_id", F.col("keywords").alias("terms"))


def _dated_tokens(spark: SparkSession, tables: str) -> DataFrame:
    docs = articles(spark, tables, "text", "language", "ts")
    return (docs.select("doc_id", "language", utc_date(F.col("ts")).alias("date"),
                        pp.spaces_tokens(stop(spark, tables, "spaces")).alias("tokens"))
            .where(F.col("date").isNotNull()))


def daily_topic_models(spark: SparkSession, tables: str, k: int = 3, size: int = 1000, min_docs: int = 2,
                       max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Three topics per day with its own vocabulary and IDF; days with fewer than two rows or
    an empty vocabulary are skipped. Days are not compared."""
    return _tfidf_topics(_dated_tokens(spark, tables), ["date"], k, size, min_docs, max_iter, seed)


def language_day_topic_models(spark: SparkSession, tables: str, languages: Sequence[str] = ("en", "hi", "ta"), k: int = 3,
                              size: int = 1000, min_docs: int = 2, max_iter: int = 10, seed: int = 42) -> DataFrame:
    """Three topics for each language and day with their own vocabulary, so that the topics of a
    day don't mix languages."""
    tokens = _dated_tokens(spark, tables).where(F.col("language").isin(*languages))
    return _tfidf_topics(tokens, ["language", "date"], k, size, min_docs, max_iter, seed)


def topic_drift_between_refits(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Each refit's topics matched to the closest topics of the refit before, with their drift:
    topic ids are arbitrary after a refit, so only the words can tell which topic went on."""
    return drift_ops.drift_between_versions(table(spark, tables, "topic_versions"), threshold)


def topic_threads(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Each English topic followed through all refits as one continuing story: the topic that started
    its thread, and how many versions ago."""
    checkpoint_root(spark)
    return threads.topic_threads(table(spark, tables, "topic_versions"), threshold)


def document_topic_mixtures(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Each English document with stored, non-empty tokens, its ingestion time and its topic
    mixture under the English topic model."""
    docs = articles(spark, tables, "ts").select("doc_id", parse_utc_timestamp(F.col("ts")).alias("ts"))
    model = current_english_model(spark, tables, k)
    if model is None:
        return docs.limit(0).withColumn("topic_distribution", F.lit(None).cast("array<double>"))
    mixed = lda.topic_mixtures(model, stored_english_tokens(spark, tables))
    return mixed.join(docs, "doc_id").select("doc_id", "ts", "topic_distribution")


def drift_features_from_mixtures(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Classifier input per day: mean topic mixture of the day's English documents under the
    current English model, and the absolute change of each component from the previous day."""
    mixtures = document_topic_mixtures(spark, tables, k).where(F.col("ts").isNotNull())
    per_item = (mixtures.select(date_of_instant(F.col("ts")).alias("period"),
                                F.posexplode("topic_distribution").alias("i", "p"))
                .groupBy("period", "i").agg(F.avg("p").alias("mean")))
    means = (per_item.groupBy("period")
             .agg(F.sort_array(F.collect_list(F.struct("i", "mean"))).alias("items"))
             .select("period", F.transform("items", lambda s: s["mean"]).alias("topic_distributions")))
    prev = F.lag("topic_distributions").over(Window.orderBy("period"))
    change = F.when(prev.isNotNull(), F.transform(F.arrays_zip(F.col("topic_distributions").alias("a"), prev.alias("b")),
                                                  lambda e: F.abs(e["a"] - e["b"])))
    return means.select(F.xxhash64("period").alias("feature_id"),
                        start_of_date(F.col("period")).alias("period_start"),
                        "topic_distributions", change.alias("drift_scores"))
