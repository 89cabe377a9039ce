"""Jobs whose result SQL cannot state exactly, checked against brute force, round trips,
invariants and held-out accuracy on the small tables."""

import math
import os

import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidewatch.operators import classify
from tidewatch.operators import preprocess as pp
from tidewatch.plans import classifier, corpus, feeds, topics
from tidewatch.plans.common import lemma, stop, table
from tidewatch.session import job_folder


def test_vocabulary_size_estimate_within_five_percent(spark, small_tables):
    estimates = {(r.group_kind, r.group_value): (r.n_docs, r.approx_terms)
                 for r in corpus.vocabulary_size_estimate(spark, small_tables).collect()}
    lemma_tokens = corpus.preprocess_lemma(spark, small_tables).collect()
    exact = {}
    for r in lemma_tokens:
        docs, terms = exact.setdefault(("language", r.language), [0, set()])
        exact[("language", r.language)][0] += 1
        terms.update(r.tokens)
    dated = corpus._dated_spaces_tokens(spark, small_tables).collect()
    for r in dated:
        key = ("day", r.date.isoformat())
        exact.setdefault(key, [0, set()])
        exact[key][0] += 1
        exact[key][1].update(r.tokens)
    assert set(estimates) == set(exact)
    for key, (n_docs, terms) in exact.items():
        assert estimates[key][0] == n_docs
        assert abs(estimates[key][1] - len(terms)) <= 0.05 * len(terms)


def test_feed_ingest_batch_round_trip_and_rerun(spark, small_tables):
    first = feeds.feed_ingest_batch(spark, small_tables).collect()
    again = feeds.feed_ingest_batch(spark, small_tables).collect()
    assert sorted(first) == sorted(again)
    stored = spark.read.parquet(job_folder(spark, "feed_ingest_batch", small_tables) + "/documents")
    assert stored.count() == len(first)
    assert sorted(tuple(r) for r in stored.select(*feeds.DOCUMENT_COLUMNS).collect()) == sorted(tuple(r) for r in first)
    assert {r.date for r in stored.select("date").distinct().collect()} == {r.ts.date() for r in first}


def test_corpus_tfidf_topics_use_the_vocabulary(spark, small_tables):
    fitted = topics.corpus_tfidf_topics(spark, small_tables).collect()
    vocabulary = {r.term for r in corpus.top_vocabulary(spark, small_tables).collect()}
    assert sorted(r.topic_id for r in fitted) == [0, 1, 2, 3, 4]
    for r in fitted:
        assert len(r.terms) == len(set(r.terms)) == 5 and set(r.terms) <= vocabulary


def test_language_topic_report_format(spark, small_tables):
    rows = topics.language_topic_report(spark, small_tables).collect()
    lexicon, exceptions = lemma(spark, small_tables)
    tokens = pp.preprocess_lemma(table(spark, small_tables, "articles"), stop(spark, small_tables), lexicon, exceptions)
    vocab = {}
    for r in tokens.collect():
        vocab.setdefault(r.language, set()).update(r.tokens)
    assert rows and {r.topic_id for r in rows} == {0, 1, 2}
    for r in rows:
        items = r.formatted.split(" + ")
        assert len(items) == 5
        weights = [float(i.split("*")[0]) for i in items]
        words = [i.split("*", 1)[1].strip('"') for i in items]
        assert weights == sorted(weights, reverse=True)
        assert set(words) <= vocab[r.language]


def test_document_mixtures_sum_to_one(spark, small_tables):
    rows = topics.document_topic_mixtures(spark, small_tables).collect()
    stored = topics.stored_english_tokens(spark, small_tables).where(F.size("tokens") > 0)
    assert {r.doc_id for r in rows} == {r.doc_id for r in stored.collect()}
    for r in rows:
        assert len(r.topic_distribution) == 5 and math.isclose(sum(r.topic_distribution), 1.0, rel_tol=1e-6)


def test_mixture_features_are_daily_means_and_changes(spark, small_tables):
    features = topics.drift_features_from_mixtures(spark, small_tables).toPandas().sort_values("period_start")
    mixtures = topics.document_topic_mixtures(spark, small_tables).where(F.col("ts").isNotNull()).toPandas()
    mixtures["day"] = pd.to_datetime(mixtures["ts"]).dt.date
    means = mixtures.groupby("day")["topic_distribution"].apply(lambda s: [sum(x) / len(s) for x in zip(*s)])
    assert len(features) == len(means)
    previous = None
    for (_, row), (day, mean) in zip(features.iterrows(), sorted(means.items())):
        assert pd.Timestamp(row.period_start).date() == day
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(row.topic_distributions, mean))
        if previous is None:
            assert row.drift_scores is None
        else:
            assert all(math.isclose(d, abs(a - b), abs_tol=1e-9) for d, a, b in zip(row.drift_scores, mean, previous))
        previous = mean


def fitted_classifier(spark, tables):
    """The classifier and the rows of both splits."""
    rows = classifier.model_rows(table(spark, tables, "drift_features"), classifier.quarantine_root(spark, tables)).persist()
    return classify.fit_drift_classifier(rows.where(F.col("split") == "train")), rows


def test_auc_equals_brute_force_pair_count(spark, small_tables):
    model, rows = fitted_classifier(spark, small_tables)
    predictions = classify.predict_drift(model, rows.where(F.col("split") == "test"))
    scored = [(r.drift_label, r.margin) for r in predictions.collect()]
    pos = [m for label, m in scored if label == 1]
    neg = [m for label, m in scored if label == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert math.isclose(classify.roc_auc(predictions), wins / (len(pos) * len(neg)), rel_tol=1e-9)
    rows.unpersist()


def test_training_accuracy_beats_majority_share(spark, small_tables):
    model, rows = fitted_classifier(spark, small_tables)
    train = model.transform(rows.where(F.col("split") == "train")).select("drift_label", "prediction").collect()
    accuracy = sum(r.drift_label == r.prediction for r in train) / len(train)
    majority = max(sum(r.drift_label for r in train), sum(1 - r.drift_label for r in train)) / len(train)
    assert accuracy >= majority
    coefficients = {r.term for r in classifier.fit_drift_classifier(spark, small_tables).collect()}
    assert coefficients == {"topic_0", "topic_1", "topic_2", "drift_0", "drift_1", "drift_2", "intercept"}
    rows.unpersist()


def test_confusion_matrix_laws(spark, small_tables):
    cells = classifier.confusion_matrix(spark, small_tables).collect()
    assert len(cells) == 4
    test_rows = fitted_classifier(spark, small_tables)[1].where(F.col("split") == "test")
    by_label = {r.drift_label: r["count"] for r in test_rows.groupBy("drift_label").count().collect()}
    for label in (0, 1):
        assert sum(c.n for c in cells if c.label == label) == by_label.get(label, 0)


def test_results_do_not_depend_on_shuffle_partitions(spark, small_tables):
    def snapshot():
        return sorted(corpus.daily_top_vocabulary(spark, small_tables).collect()), \
            sorted(topics.detect_drift(spark, small_tables).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert snapshot() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
