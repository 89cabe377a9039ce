"""Keep published topics fresh: refit on all history whenever new documents arrive.

Each micro-batch (on a 30-minute trigger) first records its English rows with stored tokens
as a history segment named by the batch id, then refits the English topic model on every
segment so far and publishes the topics as a new version named by the same batch id. Both
writes are skipped when that batch id is already committed, so replaying a batch after a
restart publishes the same table. A trigger without new input runs no batch and no refit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch import schemas
from tidewatch.operators import lda
from tidewatch.operators import preprocess as pp
from tidewatch.operators.vocabulary import term_frequencies
from tidewatch.sources import store
from tidewatch.streaming.sources import landed_files, trigger_args


def english_history_rows(batch: DataFrame) -> DataFrame:
    return (batch.where(pp.is_language("en") & F.col("cleaned_tokens").isNotNull())
            .select("doc_id", F.filter("cleaned_tokens", lambda t: t.isNotNull()).alias("tokens")))


def stream_retrain(spark: SparkSession, source: str, history: str, topics_root: str, checkpoint: str,
                   fit, every: str | None = "30 minutes", pattern: str | None = None) -> StreamingQuery:
    """``fit(tokens_df) -> DataFrame(topic_id, keywords)`` is the model refit on all history."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store.write_version(english_history_rows(batch), history, version=batch_id)
        segments = [path for v, path in store.committed_versions(spark, history) if v <= batch_id]
        everything = spark.read.parquet(*segments)
        store.write_version(fit(everything), topics_root, version=batch_id)

    docs = landed_files(spark, source, schemas.ARTICLES, pattern)
    return (docs.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(every)).start())


def refit_keywords(k: int = 5, passes: int = 10, seed: int = 42):
    """The English topic refit used by the stream: raw counts over the full dictionary."""

    def fit(tokens: DataFrame) -> DataFrame:
        bags = term_frequencies(tokens).withColumnRenamed("tf", "weight")
        return lda.topic_words(lda.fit_topics(bags, k, (), passes, seed)).select("topic_id", "keywords")
    return fit
