"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import preprocess as pp
from tidewatch.session import default_parallelism
from tidewatch.sources.tables import scan_table


def spread(df: DataFrame) -> DataFrame:
    """Deal a table that fits a single scan split to all cores. Larger tables stay as they are
    read, so no more than one split is ever moved for it."""
    return df.repartition(default_parallelism(df.sparkSession)) if df.rdd.getNumPartitions() == 1 else df


def articles(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """The document store with the given columns, on all cores."""
    cols = list(columns) if columns else None
    if cols and "doc_id" not in cols:
        cols = ["doc_id", *cols]
    return spread(scan_table(spark, tables, "articles", cols))


def stop(spark: SparkSession, tables: str, list_name: str = "letters", language: str = "en") -> list[str]:
    """One stop list of the stored stop-word table."""
    return pp.stop_list(scan_table(spark, tables, "stop_words"), language, list_name)


def lemma(spark: SparkSession, tables: str):
    """The lemma lexicon and irregular-form table."""
    return pp.lemma_tables(scan_table(spark, tables, "lemma_lexicon"), scan_table(spark, tables, "lemma_exceptions"))


def table(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    """A stored table with an optional projection."""
    return scan_table(spark, tables, name, list(columns) if columns else None)
