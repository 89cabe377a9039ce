"""Jobs over the document store: scans, filters, tokenizers, profiles and vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.time import utc_date
from tidewatch.operators import language as lang_ops
from tidewatch.operators import preprocess as pp
from tidewatch.operators import reports
from tidewatch.operators import vocabulary as vocab
from tidewatch.plans.common import articles, lemma, stop, table
from tidewatch.session import checkpoint_root, job_folder
from tidewatch.sources import store
from tidewatch.sources.tables import scan_documents as typed_documents

LEMMA_LANGUAGES = ("en", "hi", "ta")


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The document store with typed UTC ingestion time and date."""
    return typed_documents(spark, tables)


def filter_language(spark: SparkSession, tables: str, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Documents whose stored language code equals one of ``languages`` exactly; case and
    spaces count, NULL matches nothing."""
    return pp.filter_language(articles(spark, tables, "language"), languages).select("doc_id", "language")


def filter_token_state(spark: SparkSession, tables: str) -> DataFrame:
    """Each document tagged absent, empty or present by its stored tokens, to drive backfill
    and modelling filters."""
    return pp.filter_token_state(articles(spark, tables, "cleaned_tokens"))


def documents_on_date(spark: SparkSession, tables: str, day: str = "2024-03-15") -> DataFrame:
    """Documents ingested on ``day`` (UTC), whichever of the two time forms they were stored
    with."""
    return reports.documents_on_date(articles(spark, tables, "ts"), day)


def distinct_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar dates (UTC) that have documents, with their row counts."""
    return reports.distinct_dates(articles(spark, tables, "ts"))


def ingest_volume_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Feed volume per source and day: rows, distinct texts (re-polls show as a gap) and
    English rows."""
    return reports.ingest_volume_daily(articles(spark, tables, "ts", "text", "language", "source"))


def available_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Stored language values for the dashboard's picker, NULL shown as ``unknown``."""
    return reports.available_languages(table(spark, tables, "articles", "language"))


def browse_documents(spark: SparkSession, tables: str, language: str = "en") -> DataFrame:
    """Texts and comma-joined stored tokens of one language for the document browser."""
    return reports.browse_documents(articles(spark, tables, "text", "language", "cleaned_tokens"), language)


def tokenize_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Letters tokenizer on every row: lowercase ``a-z`` runs of two or more, no stop words
    removed."""
    return pp.tokenize_letters(articles(spark, tables, "text"))


def tokenize_english(spark: SparkSession, tables: str) -> DataFrame:
    """Lemma-profile English tokenizer: non-letters deleted, split on white space."""
    return pp.tokenize_english(articles(spark, tables, "text", "language"))


def tokenize_unicode(spark: SparkSession, tables: str, keep_marks: bool = True) -> DataFrame:
    """Lemma-profile tokenizer for every row that is not English: Unicode letters, marks,
    numbers and underscores kept."""
    return pp.tokenize_unicode(articles(spark, tables, "text", "language"), keep_marks)


def tokenize_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Spaces tokenizer: English rows cleaned to ASCII letters, every row split on the space
    character."""
    return pp.tokenize_by_language(articles(spark, tables, "text", "language"))


def remove_stopwords(spark: SparkSession, tables: str, list_name: str = "letters") -> DataFrame:
    """Stored tokens of English rows without the stop words of ``list_name``; other rows
    unchanged."""
    return pp.remove_stopwords(articles(spark, tables, "language", "cleaned_tokens"), stop(spark, tables, list_name))


def preprocess_letters(spark: SparkSession, tables: str) -> DataFrame:
    """Letters profile of English documents: letter runs minus the English letters stop
    list."""
    return pp.preprocess_letters(articles(spark, tables, "text", "language"), stop(spark, tables, "letters"))


def preprocess_lemma(spark: SparkSession, tables: str) -> DataFrame:
    """Lemma profile of English, Hindi and Tamil documents: English lemmatized as nouns, the
    others cleaned with Unicode classes."""
    lexicon, exceptions = lemma(spark, tables)
    return pp.preprocess_lemma(articles(spark, tables, "text", "language"), stop(spark, tables, "letters"),
                               lexicon, exceptions, LEMMA_LANGUAGES)


def preprocess_spaces(spark: SparkSession, tables: str) -> DataFrame:
    """Spaces profile of every document: English cleaned and stop-worded, all rows split on
    spaces."""
    return pp.preprocess_spaces(articles(spark, tables, "text", "language"), stop(spark, tables, "spaces"))


def lemmatize_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """English lemma-profile tokens, stop-worded, each replaced by its noun lemma from the
    lexicon tables."""
    lexicon, exceptions = lemma(spark, tables)
    return pp.lemmatize_corpus(articles(spark, tables, "text", "language"), stop(spark, tables, "letters"),
                               lexicon, exceptions)


def detect_language(spark: SparkSession, tables: str) -> DataFrame:
    """A language detected from each text (script counts, then Latin stop-word votes),
    beside the stored code."""
    words = table(spark, tables, "stop_words").where(F.col("list_name") == "letters")
    lists: dict[str, list[str]] = {}
    for code in sorted({r.language for r in words.select("language").distinct().collect()}):
        listed = pp.stop_list(words, code, "letters")
        if lang_ops.latin_script(listed):
            lists[code] = listed
    return lang_ops.detect_language(articles(spark, tables, "text", "language"), lists)


def language_code_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Stored language codes against the language detected from each text: rows per
    (stored value, detected language), to size how inconsistent the stored codes are."""
    detected = detect_language(spark, tables)
    return detected.groupBy("stored_language", "detected").agg(F.count(F.lit(1)).alias("n_docs"))


def _spaces_tokens(spark: SparkSession, tables: str, *extra: str) -> DataFrame:
    docs = articles(spark, tables, "text", "language", *extra)
    return docs.select("doc_id", *extra, pp.spaces_tokens(stop(spark, tables, "spaces")).alias("tokens"))


def _dated_spaces_tokens(spark: SparkSession, tables: str) -> DataFrame:
    tokens = _spaces_tokens(spark, tables, "ts")
    return tokens.select("doc_id", utc_date(F.col("ts")).alias("date"), "tokens").where(F.col("date").isNotNull())


def _lemma_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return preprocess_lemma(spark, tables)


def build_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Per-language dictionary of lemma-profile terms with counts, document frequencies and
    deterministic ids."""
    return vocab.build_dictionary(_lemma_tokens(spark, tables), ["language"])


def top_vocabulary(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """The ``size`` most frequent spaces-profile terms of the corpus, ranked count first,
    then term."""
    return vocab.top_vocabulary(_spaces_tokens(spark, tables), size)


def daily_top_vocabulary(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """The ``size`` most frequent spaces-profile terms of each day."""
    top = vocab.top_vocabulary_by(_dated_spaces_tokens(spark, tables), ["date"], size)
    return top.select("date", "term", "term_index", "term_count")


def bag_of_words(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """Counts of the top-``size`` spaces-profile terms per document. Term frequencies are
    computed once and feed both the vocabulary and the counts."""
    tf = vocab.term_frequencies(_spaces_tokens(spark, tables))
    return vocab.bag_of_words_of(tf, vocab.top_vocabulary_of(tf, size))


def document_tfidf(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """Unnormalized TF-IDF of the top ``size`` spaces-profile terms per document, with N
    counting every document."""
    tf = vocab.term_frequencies(_spaces_tokens(spark, tables))
    top = vocab.top_vocabulary_of(tf, size)
    return vocab.vocabulary_tfidf(tf, top, articles(spark, tables).count()).select("doc_id", "term_index", "weight")


def daily_tfidf_features(spark: SparkSession, tables: str, size: int = 1000) -> DataFrame:
    """Per date: own top-``size`` vocabulary and own IDF; unnormalized TF-IDF per document."""
    tokens = _dated_spaces_tokens(spark, tables)
    tf = vocab.term_frequencies(tokens, ["date"])
    top = vocab.top_vocabulary_by_of(tf, ["date"], size)
    n_docs = tokens.groupBy("date").agg(F.count(F.lit(1)).alias("n_docs"))
    return vocab.vocabulary_tfidf(tf, top, n_docs, ["date"]).select("date", "doc_id", "term", "weight")


def eligible_groups(spark: SparkSession, tables: str, min_docs: int = 2) -> DataFrame:
    """Language and day groups with enough documents to fit a topic model."""
    dated = articles(spark, tables, "ts").select("doc_id", utc_date(F.col("ts")).alias("date"))
    return reports.eligible_groups(_lemma_tokens(spark, tables), dated, min_docs, LEMMA_LANGUAGES)


def vocabulary_size_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct terms per language and per day, within 5%, to size dictionaries
    before fitting."""
    by_language = (vocab.distinct_term_estimate(_lemma_tokens(spark, tables).withColumnRenamed("language", "group_value"),
                                                ["group_value"])
                   .withColumn("group_kind", F.lit("language")))
    dated = _dated_spaces_tokens(spark, tables).withColumn("group_value", F.date_format("date", "yyyy-MM-dd"))
    by_day = vocab.distinct_term_estimate(dated, ["group_value"]).withColumn("group_kind", F.lit("day"))
    return by_language.unionByName(by_day).select("group_kind", "group_value", "n_docs", "approx_terms")


def token_backfill(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Fill missing English tokens with the letters profile and publish the result as a new version of
    the document table; returns the published (doc_id, cleaned_tokens).

    The table is kept by day of ingestion. A rerun writes only the days whose articles changed, and
    all of them if the stop words did.
    """
    target = target or job_folder(spark, "token_backfill", tables) + "/documents_by_day"
    words = stop(spark, tables, "letters")
    day = F.coalesce(F.date_format(utc_date(F.col("ts")), "yyyy-MM-dd"), F.lit("undated"))
    filled = store.refresh_partitions(table(spark, tables, "articles"), day, " ".join(words), lambda docs: pp.backfill_tokens(docs, words), target)
    return filled.select("doc_id", "cleaned_tokens")


def daily_vocabulary_shift(spark: SparkSession, tables: str) -> DataFrame:
    """How far each language's news vocabulary moved since the day before, and which words drove it,
    independent of any topic model."""
    checkpoint_root(spark)
    lexicon, exceptions = lemma(spark, tables)
    docs = articles(spark, tables, "text", "language", "ts").where(F.col("language").isin(*LEMMA_LANGUAGES))
    tokens = pp.with_lemma_tokens(docs.withColumn("date", utc_date(F.col("ts"))).where(F.col("date").isNotNull()),
                                  stop(spark, tables, "letters"), lexicon, exceptions)
    return vocab.vocabulary_shift(tokens.select("language", "date", "tokens"))
