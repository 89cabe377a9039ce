"""Topic similarity worked case and properties of pairs and scores."""

import datetime as dt
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.operators import drift

WORKED = {0: ["market", "stock", "trade", "bank", "rate"], 1: ["market", "stock", "trade", "bank", "oil"],
          2: ["match", "team", "goal", "coach", "trade"], 3: ["vote", "poll", "party", "senate", "law"],
          4: ["market", "stock", "trade", "bank", "rate"]}


def topics_frame(spark, topics, run_id=7):
    rows = [(run_id, t, kw) for t, kw in topics.items()]
    return spark.createDataFrame(rows, "run_id long, topic_id int, keywords array<string>")


def test_worked_similarity_case(spark):
    scored = drift.detect_drift(drift.topic_similarity(topics_frame(spark, WORKED)))
    got = {(r.topic_id_1, r.topic_id_2): (r.similarity_score, r.drift_detected) for r in scored.collect()}
    assert len(got) == 10
    assert got[(0, 4)] == (1.0, False)
    assert got[(0, 1)] == (0.6699, True) and got[(1, 4)] == (0.6699, True)
    assert got[(0, 2)] == (0.1004, True) and got[(2, 4)] == (0.1004, True)
    assert got[(1, 2)] == (0.0936, True)
    for pair in [(0, 3), (1, 3), (2, 3), (3, 4)]:
        assert got[pair] == (0.0, True)


def test_scores_depend_on_the_other_topics(spark):
    changed = dict(WORKED)
    changed[2] = ["apple", "pear", "plum", "fig", "kiwi"]
    changed[4] = ["sun", "moon", "star", "sky", "cloud"]
    scored = drift.detect_drift(drift.topic_similarity(topics_frame(spark, changed)))
    row = scored.where((F.col("topic_id_1") == 0) & (F.col("topic_id_2") == 1)).first()
    assert row.similarity_score == 0.7225 and row.drift_detected is False


def test_single_topic_has_no_pairs(spark):
    assert drift.topic_similarity(topics_frame(spark, {0: ["a", "b"]})).count() == 0


def test_unit_vectors_and_case_insensitivity(spark):
    topics = {0: ["Market", "STOCK", "stock"], 1: ["market"], 2: [], 3: None}
    vec = drift.topic_tfidf(topics_frame(spark, topics), ["run_id"], ["topic_id"])
    norms = {r.topic_id: r.n for r in vec.groupBy("topic_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()}
    assert set(norms) == {0, 1}
    assert all(abs(n - 1) < 1e-12 for n in norms.values())
    terms = {r.term for r in vec.collect()}
    assert terms == {"market", "stock"}


words = st.lists(st.sampled_from(["a1", "bb", "cc", "dd", "ee", "ff", "gg"]), max_size=5)


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(0, 6), words, min_size=0, max_size=6))
def test_pair_properties(spark, topics):
    sims = drift.topic_similarity(topics_frame(spark, topics)).collect()
    n = len(topics)
    assert len(sims) == n * (n - 1) // 2
    assert {(r.topic_id_1, r.topic_id_2) for r in sims} == set(itertools.combinations(sorted(topics), 2))
    for r in sims:
        assert -1e-12 <= r.similarity <= 1 + 1e-12
        if topics[r.topic_id_1] and topics[r.topic_id_1] == topics[r.topic_id_2]:
            assert abs(r.similarity - 1) < 1e-9


def test_a_keyword_in_every_topic_gives_the_right_overlaps(spark):
    start, rows = dt.datetime(2024, 3, 1), []
    for i in range(60):
        words = ["Everywhere", f"w{i % 7}", f"v{i % 5}", f"u{i % 3}"]
        rows.append((i, i % 2, ["en", "hi", "ta", None][i % 4], start + dt.timedelta(hours=11 * i), words, "language"))
    topics = spark.createDataFrame(rows, "run_id long, topic_id int, language string, fitted_at timestamp, keywords array<string>, scope string")

    def best(a):
        return max((len(set(a[4]) & set(b[4])) / len(set(a[4]) | set(b[4])) for b in rows
                    if a[2] and b[2] and a[2] != b[2] and abs(a[3] - b[3]) <= dt.timedelta(days=7)), default=0)
    found = {r.run_id: r.best_overlap for r in drift.cross_language_overlap(topics).collect()}
    assert found == pytest.approx({r[0]: best(r) for r in rows})
