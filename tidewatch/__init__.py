"""tidewatch: topic discovery and topic-drift tracking for news corpora on Apache Spark.

The package is a set of DataFrame -> DataFrame steps:

* ``sources``   -- typed reads of the document store and landed feed replies, versioned writes.
* ``functions`` -- column expressions (tokenizers, time parsing, keyed buckets) that stay inside the JVM.
* ``operators`` -- corpus preprocessing, vocabularies and TF-IDF, LDA topic fits, drift scoring,
                   the drift classifier and dashboard reports.
* ``plans``     -- whole jobs: each reads a folder of tables and returns its result as a DataFrame.
* ``streaming`` -- Structured Streaming versions of ingestion, retraining and drift monitoring.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
