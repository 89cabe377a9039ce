"""Jobs over the appended drift-score history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import drift as drift_ops
from tidewatch.operators import reports
from tidewatch.plans.common import table

DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored pair score with a Yes/No label from its stored flag."""
    return reports.drift_report(table(spark, tables, "drift_scores"))


def drift_flag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored scores per first topic id and drift label: the bars of the drift chart."""
    return reports.drift_flag_counts(table(spark, tables, "drift_scores", "topic_id_1", "drift_detected"))


def scored_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct stored topic pairs with their number of scores, for picking a trend series."""
    return reports.scored_pairs(table(spark, tables, "drift_scores", "topic_id_1", "topic_id_2"))


def drift_trend(spark: SparkSession, tables: str, id_1: int = 0, id_2: int = 1) -> DataFrame:
    """Score history of one ordered topic pair, numbered in time order."""
    return reports.drift_trend(table(spark, tables, "drift_scores"), id_1, id_2)


def drift_anomalies(spark: SparkSession, tables: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                    threshold: float = 0.7) -> DataFrame:
    """Scores after ``cutoff`` below ``threshold``, with their distance from the pair's
    earlier baseline."""
    return drift_ops.drift_anomalies(table(spark, tables, "drift_scores"), cutoff, threshold)
