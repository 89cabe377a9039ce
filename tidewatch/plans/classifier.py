"""The drift classifier job and its parts, over the stored drift features."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import classify
from tidewatch.plans.common import table
from tidewatch.session import checkpoint_root, job_folder
from tidewatch.sources import store

def _labelled(features: DataFrame, *keys: str) -> DataFrame:
    return classify.label_drift(classify.expand_features(features, keys=("feature_id", *keys)))


def quarantine_root(spark: SparkSession, tables: str) -> str:
    """Where rows that the classifier can't use are kept: ``/rows``, and ``/counts`` per run."""
    return job_folder(spark, "drift_features_quarantine", tables)


def usable_rows(features: DataFrame, quarantine: str, *keys: str) -> DataFrame:
    """Labelled rows whose six features are all present, with further ``keys``. The others are written to
    ``quarantine`` as a new version, with their number beside them."""
    complete, incomplete = classify.complete_rows(_labelled(features, *keys))
    version, path = store.write_version(incomplete, f"{quarantine}/rows")
    counted = features.sparkSession.read.schema(incomplete.schema).parquet(path).agg(F.count("*").alias("quarantined"))
    store.write_version(counted, f"{quarantine}/counts", version)
    return complete


def model_rows(features: DataFrame, quarantine: str) -> DataFrame:
    """Complete rows of a drift-feature table, labelled, assembled and split."""
    return classify.split_train_test(classify.assemble_features(usable_rows(features, quarantine)))


def expand_features(spark: SparkSession, tables: str) -> DataFrame:
    """The first three topic and drift items of each stored period as 32-bit float columns."""
    return classify.expand_features(table(spark, tables, "drift_features"))


def label_drift(spark: SparkSession, tables: str) -> DataFrame:
    """The drift label of each stored period (any of its first three drift items above 0.1)."""
    return _labelled(table(spark, tables, "drift_features")).select("feature_id", "drift_label")


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature vectors and labels of complete periods; incomplete ones are quarantined and
    counted."""
    features = table(spark, tables, "drift_features")
    assembled = classify.assemble_features(usable_rows(features, quarantine_root(spark, tables)))
    return assembled.select("feature_id", vector_to_array("features").alias("features"), "drift_label")


def split_train_test(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed 80/20 train/test split of every stored period."""
    return classify.split_train_test(table(spark, tables, "drift_features", "feature_id")) \
        .select("feature_id", "bucket", "split")


@contextmanager
def _predictions(features: DataFrame, quarantine: str) -> Iterator[tuple]:
    """The fitted classifier and its cached predictions on held-out rows, released at the end."""
    rows = model_rows(features, quarantine).persist(StorageLevel.MEMORY_AND_DISK)
    model = classify.fit_drift_classifier(rows.where(F.col("split") == "train"))
    predictions = classify.predict_drift(model, rows.where(F.col("split") == "test")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield model, predictions
    finally:
        predictions.unpersist()
        rows.unpersist()


def _stored_predictions(spark: SparkSession, tables: str):
    return _predictions(table(spark, tables, "drift_features"), quarantine_root(spark, tables))


def fit_drift_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficients of the drift classifier fitted on the training periods."""
    with _stored_predictions(spark, tables) as (model, _):
        return classify.coefficients(spark, model)


def predict_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Margin, probability and predicted class of every held-out period."""
    checkpoint_root(spark)
    with _stored_predictions(spark, tables) as (_, predictions):
        return predictions.select("feature_id", "drift_label", "margin", "probability", "prediction").checkpoint()


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact area under the ROC curve of the classifier's margin on held-out periods."""
    with _stored_predictions(spark, tables) as (_, predictions):
        return spark.createDataFrame([(classify.roc_auc(predictions),)], "auc double")


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 on held-out periods."""
    checkpoint_root(spark)
    with _stored_predictions(spark, tables) as (_, predictions):
        return classify.classification_report(predictions).select(
            "accuracy", "weighted_precision", "weighted_recall", "weighted_f1").checkpoint()


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out periods counted by actual and predicted class, all four cells present."""
    checkpoint_root(spark)
    with _stored_predictions(spark, tables) as (_, predictions):
        return classify.confusion_matrix(predictions).checkpoint()


def drift_classifier_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Expand, label, quarantine, split, fit, predict once, then AUC, weighted metrics and the
    confusion matrix from that one persisted prediction table."""
    return evaluate_classifier(table(spark, tables, "drift_features"), quarantine_root(spark, tables))


def mixture_drift_classifier(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The classifier job on period features Spark derives from the article store: mean topic
    mixture per day under the current English model (its first three topics are the features)
    and its change from the previous day."""
    from tidewatch.plans.topics import drift_features_from_mixtures
    checkpoint_root(spark)
    # The features come from a topic model fit; checkpointing them to the shared folder cuts
    # that lineage, so the classifier's several passes read the derived rows back.
    features = drift_features_from_mixtures(spark, tables, k).checkpoint(eager=True)
    return evaluate_classifier(features, job_folder(spark, "mixture_features_quarantine", tables))


def forecast_root(spark: SparkSession, tables: str) -> str:
    """Where forecasts keep ``/quarantine``, ``/evaluation`` and ``/confusion_matrix``, a version per run."""
    return job_folder(spark, "next_period_drift_forecast", tables)


def next_period_drift_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Will the next period drift? Each period's chance, by a model of the earlier periods; how well it
    foretells the later ones is written beside it (``forecast_root``)."""
    root = forecast_root(spark, tables)
    labelled = usable_rows(table(spark, tables, "drift_features"), f"{root}/quarantine", "period_start")
    periods = classify.next_periods(labelled).withColumn("drift_label", F.col("next_label"))
    rows = classify.assemble_features(periods).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where(F.col("split") == "train")
        if train.isEmpty():
            unknown = {"probability": F.lit(None).cast("double"), "prediction": F.lit(None).cast("int")}
            return rows.select("feature_id", "period_start", "split", "next_label").withColumns(unknown).checkpoint()
        model = classify.fit_drift_classifier(train, max_iter=500, tolerance=1e-9)
        tested = classify.predict_drift(model, rows.where(F.col("split") == "test"))
        store.write_version(evaluation(tested), f"{root}/evaluation")
        store.write_version(classify.confusion_matrix(tested), f"{root}/confusion_matrix")
        return model.transform(rows).select(
            "feature_id", "period_start", "split", "next_label", vector_to_array("probability")[1].alias("probability"),
            F.col("prediction").cast("int").alias("prediction")).checkpoint()
    finally:
        rows.unpersist()


def evaluate_classifier(features: DataFrame, quarantine: str) -> DataFrame:
    """Held-out evaluation of the drift classifier on a drift-feature table."""
    with _predictions(features, quarantine) as (_, predictions):
        return evaluation(predictions)


def evaluation(predictions: DataFrame) -> DataFrame:
    """One row with the number of predictions, their AUC, weighted metrics and confusion matrix."""
    spark = predictions.sparkSession
    report = classify.classification_report(predictions).first()
    auc = classify.roc_auc(predictions)
    n_test = int(report.tn + report.fp + report.fn + report.tp)
    values = [(n_test, auc, report.accuracy, report.weighted_precision, report.weighted_recall, report.weighted_f1,
               int(report.tn), int(report.fp), int(report.fn), int(report.tp))]
    return spark.createDataFrame(values, "n_test bigint, auc double, accuracy double, weighted_precision double, "
                                         "weighted_recall double, weighted_f1 double, tn bigint, fp bigint, "
                                         "fn bigint, tp bigint")
