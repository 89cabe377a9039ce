"""Continuous drift-score monitoring against a fixed historical baseline.

The baseline (per-pair mean and spread before a cutoff) is computed once and written as a
table; the stream of appended scores is joined to that static table in every micro-batch.
The join is stateless, and the file sink's commit log keeps restarts free of duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewatch import schemas
from tidewatch.operators import drift as drift_ops
from tidewatch.streaming.sources import landed_files, trigger_args


def stream_anomalies(spark: SparkSession, source: str, baseline: DataFrame, sink: str, checkpoint: str,
                     cutoff, threshold: float = 0.7, every: str | None = "1 minute",
                     pattern: str | None = None) -> StreamingQuery:
    scores = landed_files(spark, source, schemas.DRIFT_SCORES, pattern)
    anomalies = drift_ops.score_anomalies(scores, baseline, cutoff, threshold)
    return (anomalies.writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(every)).start())
