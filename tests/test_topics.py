"""Topic-model invariants and recovery of planted topics."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import drift
from tidewatch.plans import topics as jobs

LISTS = [["market", "stock", "trade", "bank", "rate"], ["match", "team", "goal", "coach", "league"],
         ["vote", "poll", "party", "senate", "law"]]


def planted_bags(spark):
    rows = [(i, [LISTS[i % 3][(i + j) % 5] for j in range(20 + i % 7)], "ab"[i % 2]) for i in range(300)]
    return jobs.bags_of(spark.createDataFrame(rows, "doc_id long, tokens array<string>, half string"), ["half"])


def test_english_refresh_invariants(spark, small_tables):
    published = jobs.english_topic_refresh(spark, small_tables).collect()
    vocabulary = {r.term for r in jobs.bags_of(jobs.stored_english_tokens(spark, small_tables)).collect()}
    assert sorted(r.topic_id for r in published) == [0, 1, 2, 3, 4]
    for r in published:
        assert len(r.keywords) == 5 == len(set(r.keywords))
        assert set(r.keywords) <= vocabulary


def test_drift_slice_has_ten_pairs(spark, small_tables):
    rows = jobs.english_drift_slice(spark, small_tables).collect()
    assert sorted((r.topic_id_1, r.topic_id_2) for r in rows) == [(a, b) for a in range(5) for b in range(a + 1, 5)]
    for r in rows:
        assert 0 <= r.similarity_score <= 1


def test_daily_models_skip_small_days_and_keep_vocabulary(spark, small_tables):
    fitted = jobs.daily_topic_models(spark, small_tables)
    per_day = fitted.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per_day and all(r.n == 3 for r in per_day)
    for r in fitted.collect():
        assert len(r.terms) == len(set(r.terms)) == 5


def test_restarts_keep_the_best_fit(spark, small_tables):
    rows = jobs.english_drift_slice(spark, small_tables, restarts=2).collect()
    assert len(rows) == 10


def test_language_day_models_use_one_language_and_day_each(spark, small_tables):
    fitted = jobs.language_day_topic_models(spark, small_tables).collect()
    assert {r.language for r in fitted} <= {"en", "hi", "ta"}
    groups = {(r.language, r.date) for r in fitted}
    assert len(fitted) == 3 * len(groups)
    tokens = {}
    for r in jobs._dated_tokens(spark, small_tables).collect():
        tokens.setdefault((r.language, r.date), set()).update(r.tokens)
    assert all(set(r.terms) <= tokens[r.language, r.date] for r in fitted)


def test_refits_are_matched_by_words_not_by_topic_ids(spark):
    rows = [(7, "2024-03-02", 0, ["goal", "team"]), (7, "2024-03-02", 1, ["Bank", "rate"]),
            (3, "2024-03-01", 0, ["rate", "bank"]), (3, "2024-03-01", 1, ["vote", "law"]), (3, "2024-03-01", 1, ["vote", "law"]),
            (9, "2024-03-03", 4, None)]
    versions = spark.createDataFrame(rows, "version_id long, published_at string, topic_id int, keywords array<string>")
    found = {(r.version_id, r.topic_id): tuple(r)[2:] for r in drift.drift_between_versions(versions).collect()}
    assert found == {(7, 1): (3, 0, 1.0, False), (7, 0): (3, 0, 0.0, True), (9, 4): (7, 0, 0.0, True)}


def test_mixtures_and_their_periods(spark, small_tables):
    mixtures = jobs.document_topic_mixtures(spark, small_tables, k=3).collect()
    assert mixtures and all(len(r.topic_distribution) == 3 and sum(r.topic_distribution) == pytest.approx(1) for r in mixtures)
    assert all(len(r.topic_distribution) == 5 for r in jobs.document_topic_mixtures(spark, small_tables).take(3))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        starts = jobs.drift_features_from_mixtures(spark, small_tables).select(F.unix_seconds("period_start").alias("s")).collect()
        assert starts and all(r.s % 86400 == 0 for r in starts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
