"""Explicit schemas of the stored tables and of a landed feed reply."""

from pyspark.sql import types as T

ARTICLES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("cleaned_tokens", T.ArrayType(T.StringType())),
    T.StructField("source", T.StringType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

TOPIC_SETS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("scope", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("period_date", T.DateType()),
    T.StructField("fitted_at", T.TimestampType()),
    T.StructField("topic_id", T.IntegerType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

TOPIC_VERSIONS = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("topic_id", T.IntegerType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

DRIFT_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("topic_id_1", T.IntegerType()),
    T.StructField("topic_id_2", T.IntegerType()),
    T.StructField("similarity_score", T.DoubleType()),
    T.StructField("drift_detected", T.BooleanType()),
    T.StructField("scored_at", T.TimestampType()),
])

DRIFT_FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("period_start", T.TimestampType()),
    T.StructField("topic_distributions", T.ArrayType(T.DoubleType())),
    T.StructField("drift_scores", T.ArrayType(T.DoubleType())),
])

STOP_WORDS = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
])

LEMMA_LEXICON = T.StructType([T.StructField("lemma", T.StringType())])

LEMMA_EXCEPTIONS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

TABLES = {
    "articles": ARTICLES,
    "feed_responses": FEED_RESPONSES,
    "topic_sets": TOPIC_SETS,
    "topic_versions": TOPIC_VERSIONS,
    "drift_scores": DRIFT_SCORES,
    "drift_features": DRIFT_FEATURES,
    "stop_words": STOP_WORDS,
    "lemma_lexicon": LEMMA_LEXICON,
    "lemma_exceptions": LEMMA_EXCEPTIONS,
}

# One landed reply of the news feed. Only the fields the jobs use are declared;
# the parser ignores the rest.
FEED_ARTICLE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
])
FEED_REPLY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("totalResults", T.LongType()),
    T.StructField("articles", T.ArrayType(FEED_ARTICLE)),
])

# Document rows written by the ingesters.
STORED_DOCUMENT = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cleaned_tokens", T.ArrayType(T.StringType())),
])

# Articles of replies as the repeat filter records them.
ARTICLE_OCCURRENCE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetched_date", T.DateType()),
])
