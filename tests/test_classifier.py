"""Labels, metrics worked case and model invariants of the drift classifier."""

import datetime as dt
import math
import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tidewatch.operators import classify


def test_label_worked_cases(spark):
    rows = [(1, [0.05, 0.02, 0.09]), (2, [0.05, 0.20, 0.00]), (3, [0.10, 0.00, 0.00]), (4, [0.0, 0.0, 0.0, 0.9]),
            (5, [0.05]), (6, None), (7, [None, 0.5, None])]
    df = spark.createDataFrame([(i, [0.3, 0.3, 0.4], d) for i, d in rows],
                               "feature_id long, topic_distributions array<double>, drift_scores array<double>")
    labelled = classify.label_drift(classify.expand_features(df))
    got = {r.feature_id: r.drift_label for r in labelled.collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 1}
    complete, quarantined = classify.complete_rows(labelled)
    assert {r.feature_id for r in quarantined.collect()} == {5, 6, 7}
    assert complete.count() == 4


def test_keyed_split_is_stable(spark):
    df = spark.range(1000).withColumnRenamed("id", "feature_id")
    one = {r.feature_id: r.split for r in classify.split_train_test(df.repartition(1)).collect()}
    many = {r.feature_id: r.split for r in classify.split_train_test(df.repartition(7)).collect()}
    assert one == many
    assert sum(1 for s in one.values() if s == "test") == 197


SCORED = [(1, 0.9), (1, 0.8), (0, 0.7), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.3), (0, 0.2), (0, 0.15), (0, 0.1)]


@pytest.fixture(scope="module")
def fixed_predictions(spark):
    rows = [(i, label, Vectors.dense([-s, s]), 1.0 if s > 0.5 else 0.0) for i, (label, s) in enumerate(SCORED)]
    return spark.createDataFrame(rows, ["feature_id", "drift_label", "rawPrediction", "prediction"])


def test_metrics_worked_case(fixed_predictions):
    cells = {(r.label, r.prediction): r.n for r in classify.confusion_matrix(fixed_predictions).collect()}
    assert cells == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    report = classify.classification_report(fixed_predictions).first()
    assert math.isclose(report.accuracy, 0.7)
    assert math.isclose(report.weighted_precision, 0.72)
    assert math.isclose(report.weighted_recall, 0.7)
    assert math.isclose(report.weighted_f1, 0.703030303, rel_tol=1e-6)
    assert math.isclose(classify.roc_auc(fixed_predictions), 0.854166667, rel_tol=1e-6)


def test_auc_is_none_with_one_class(fixed_predictions):
    assert classify.roc_auc(fixed_predictions.where(F.col("drift_label") == 1)) is None


def test_model_invariants(spark, small_tables):
    from tidewatch.plans import classifier as job
    predictions = job.predict_drift(spark, small_tables).collect()
    assert predictions
    for r in predictions:
        assert math.isclose(r.probability, 1 / (1 + math.exp(-r.margin)), rel_tol=1e-9, abs_tol=1e-12)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    evaluation = job.drift_classifier_evaluation(spark, small_tables).first()
    assert evaluation.tn + evaluation.fp + evaluation.fn + evaluation.tp == evaluation.n_test
    assert math.isclose(evaluation.weighted_recall, evaluation.accuracy)
    assert evaluation.auc > 0.5


def test_incomplete_rows_are_quarantined_with_their_count(spark, tmp_path):
    from tidewatch.plans import classifier as job
    from tidewatch.sources import store
    rows = [(1, [0.3, 0.3, 0.4], [0.0, 0.2, 0.0]), (2, [0.3, 0.3, 0.4], [0.1]), (3, None, [0.0, 0.0, 0.0])]
    features = spark.createDataFrame(rows, "feature_id long, topic_distributions array<double>, drift_scores array<double>")
    assert [r.feature_id for r in job.usable_rows(features, str(tmp_path)).collect()] == [1]
    assert {r.feature_id for r in store.read_latest(spark, f"{tmp_path}/rows").collect()} == {2, 3}
    assert store.read_latest(spark, f"{tmp_path}/counts").first().quarantined == 2


def test_classifier_on_features_derived_from_articles(spark, small_tables):
    from tidewatch.plans import classifier as job
    evaluation = job.mixture_drift_classifier(spark, small_tables).first()
    assert evaluation.tn + evaluation.fp + evaluation.fn + evaluation.tp == evaluation.n_test


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_is_trained_on_earlier_periods(spark, small_tables, scale):
    from tidewatch.plans import classifier as job
    from tidewatch.sources import store
    tables = os.path.join(os.path.dirname(small_tables), scale)
    first = {}
    for r in classify.label_drift(classify.expand_features(spark.read.parquet(f"{tables}/drift_features.parquet"), keys=("feature_id", "period_start"))).collect():
        if None not in tuple(r):
            first[r.period_start] = min(first.get(r.period_start, r), r, key=lambda r: r.feature_id)
    periods = [first[start] for start in sorted(first)]
    n = len(periods) - 1
    wanted = {r.feature_id: (r.period_start, "train" if i < 8 * n // 10 else "test", after.drift_label) for i, (r, after) in enumerate(zip(periods, periods[1:]))}
    found = {r.feature_id: r for r in job.next_period_drift_forecast(spark, tables).collect()}
    assert {i: (r.period_start, r.split, r.next_label) for i, r in found.items()} == wanted
    assert all(r.prediction == (r.probability > 0.5) for r in found.values())
    train = [r for r in periods[:-1] if found[r.feature_id].split == "train"]
    for value in [lambda r: 1.0, *(lambda r, c=c: r[c] for c in classify.FEATURE_COLUMNS)]:
        assert sum(value(r) * (found[r.feature_id].probability - found[r.feature_id].next_label) for r in train) / len(train) == pytest.approx(0, abs=0.001)
    evaluation = store.read_latest(spark, job.forecast_root(spark, tables) + "/evaluation").first()
    assert evaluation.n_test == n - len(train)
    assert evaluation.tp == sum(r.prediction == r.next_label == 1 for r in found.values() if r.split == "test")


@pytest.mark.parametrize("periods", [0, 1, 2, 4])
def test_short_histories_can_be_forecast(spark, tmp_path, periods):
    """Made-up periods that never drift."""
    from tidewatch import schemas
    from tidewatch.plans import classifier as job
    rows = [(i, dt.datetime(2024, 3, 1 + i), [0.2, 0.3, 0.5], [0.0, 0.0, 0.01 * i]) for i in range(periods)]
    spark.createDataFrame(rows, schemas.DRIFT_FEATURES).write.parquet(f"{tmp_path}/drift_features.parquet")
    found = job.next_period_drift_forecast(spark, str(tmp_path)).collect()
    assert len(found) == max(periods - 1, 0) and all(r.next_label == 0 and r.prediction in (0, None) for r in found)
