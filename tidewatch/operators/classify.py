"""The drift classifier: feature expansion, labels, keyed split, logistic regression, metrics.

Features and labels are column expressions. The model is MLlib's logistic regression; every
metric is an aggregate over one persisted prediction table, so the model scores each held-out
row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.keys import md5_bucket
from tidewatch.operators.vocabulary import row_number_within

TOPIC_COLUMNS = ["topic_0", "topic_1", "topic_2"]
DRIFT_COLUMNS = ["drift_0", "drift_1", "drift_2"]
FEATURE_COLUMNS = TOPIC_COLUMNS + DRIFT_COLUMNS


def expand_features(features: DataFrame, k: int = 3, keys: Sequence[str] = ("feature_id",)) -> DataFrame:
    """The first ``k`` items of each array as 32-bit floats; short or NULL arrays give NULL."""
    cols = [F.try_element_at("topic_distributions", F.lit(i + 1)).cast("float").alias(f"topic_{i}") for i in range(k)]
    cols += [F.try_element_at("drift_scores", F.lit(i + 1)).cast("float").alias(f"drift_{i}") for i in range(k)]
    return features.select(*keys, *cols)


def label_drift(expanded: DataFrame, threshold: float = 0.1, columns: Sequence[str] = tuple(DRIFT_COLUMNS)) -> DataFrame:
    """1 when any drift column, widened to double, exceeds ``threshold``; NULLs never count.
    Because of the float cast a stored 0.1 counts as above 0.1."""
    above = [F.coalesce(F.col(c).cast("double") > threshold, F.lit(False)) for c in columns]
    any_above = above[0]
    for a in above[1:]:
        any_above = any_above | a
    return expanded.withColumn("drift_label", F.when(any_above, 1).otherwise(0))


def complete_rows(labelled: DataFrame, columns: Sequence[str] = tuple(FEATURE_COLUMNS)) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every feature present and the quarantined rest."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    return labelled.where(complete), labelled.where(~complete)


def assemble_features(labelled: DataFrame, columns: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Pack the feature columns of complete rows into one ``features`` vector."""
    complete, _ = complete_rows(labelled, columns)
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(complete)


def split_train_test(df: DataFrame, key: str = "feature_id", seed: int = 42, test_from: int = 80) -> DataFrame:
    """Keyed, reproducible split: md5 bucket of the key, buckets >= ``test_from`` are test."""
    bucket = md5_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") >= test_from, "test").otherwise("train"))


def next_periods(labelled: DataFrame, train_percent: int = 80) -> DataFrame:
    """Each period with the label of the one after it (``next_label``), the earliest ``train_percent``
    for training; the last period, whose future isn't known, is left out.

    Of rows that share a ``period_start`` the one with the smallest ``feature_id`` stays. Periods are
    numbered slice by slice, so that no task holds them all.
    """
    rows = labelled.groupBy("period_start").agg(F.min_by(F.struct(*labelled.columns), "feature_id").alias("row")).select("row.*")
    numbered = row_number_within(rows, [], [F.col("period_start")], "place")
    following = numbered.select((F.col("place") - 1).alias("place"), F.col("drift_label").alias("next_label"))
    last_for_training = max(numbered.count() - 1, 0) * train_percent // 100
    split = F.when(F.col("place") <= last_for_training, "train").otherwise("test")
    return numbered.join(following, "place").withColumn("split", split).drop("place")


def fit_drift_classifier(train: DataFrame, max_iter: int = 100, tolerance: float = 1e-6) -> LogisticRegressionModel:
    """Logistic regression with intercept, standardized features and no penalty."""
    lr = LogisticRegression(featuresCol="features", labelCol="drift_label", maxIter=max_iter, tol=tolerance,
                            regParam=0.0, elasticNetParam=0.0, standardization=True, fitIntercept=True)
    return lr.fit(train)


def coefficients(spark: SparkSession, model: LogisticRegressionModel,
                 columns: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Fitted coefficients on the original feature scale, plus the intercept."""
    rows = [(c, float(v)) for c, v in zip(columns, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict_drift(model: LogisticRegressionModel, test: DataFrame) -> DataFrame:
    """Margin, probability of drift and predicted class (probability above 0.5)."""
    scored = model.transform(test)
    return scored.select("feature_id", "drift_label",
                         vector_to_array("rawPrediction")[1].alias("margin"),
                         vector_to_array("probability")[1].alias("probability"),
                         "prediction", "rawPrediction")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts of (label, prediction) over {0,1} x {0,1}; empty cells are 0."""
    counts = (predictions.groupBy(F.col("drift_label").cast("int").alias("label"),
                                  F.col("prediction").cast("int").alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n")))
    spark = predictions.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    return (cells.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Accuracy and class-support-weighted precision, recall and F1 (0 where undefined)."""
    c = (predictions.agg(
        F.sum(F.when((F.col("drift_label") == 0) & (F.col("prediction") == 0), 1).otherwise(0)).alias("tn"),
        F.sum(F.when((F.col("drift_label") == 0) & (F.col("prediction") == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("drift_label") == 1) & (F.col("prediction") == 0), 1).otherwise(0)).alias("fn"),
        F.sum(F.when((F.col("drift_label") == 1) & (F.col("prediction") == 1), 1).otherwise(0)).alias("tp")))
    return metrics_from_counts(c)


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def metrics_from_counts(c: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f0 = _ratio(2 * p0 * r0, p0 + r0)
    f1 = _ratio(2 * p1 * r1, p1 + r1)
    w0, w1 = tn + fp, fn + tp
    return c.select(
        _ratio(tn + tp, n).alias("accuracy"),
        _ratio(w0 * p0 + w1 * p1, n).alias("weighted_precision"),
        _ratio(w0 * r0 + w1 * r1, n).alias("weighted_recall"),
        _ratio(w0 * f0 + w1 * f1, n).alias("weighted_f1"),
        *[F.col(x).cast("bigint").alias(x) for x in ("tn", "fp", "fn", "tp")])


def roc_auc(predictions: DataFrame) -> float | None:
    """Exact area under the ROC curve of the margin (ties count one half); None when a class
    is missing. ``numBins=0`` keeps every distinct score, and the evaluator sorts and sweeps
    the scores across the cluster."""
    counts = predictions.agg(F.sum(F.col("drift_label")).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if counts.n == 0 or counts.pos in (0, counts.n):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="drift_label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(predictions.withColumn("drift_label", F.col("drift_label").cast("double"))))
