"""Intermediate tables under the shared checkpoint folder.

A table written there cuts the lineage of a long job and survives the loss of any executor.
Everything below ``<checkpoint folder>/tidewatch/llm`` may go once the results that used it have
been read; lazily evaluated results are the reason why the operators don't remove it themselves.
A job that has read such a result to its end can remove what was staged for it (``remove_staged``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import checkpoint_root, ship_package


def new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/tidewatch/llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as a scan of what was written."""
    path = new_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, name: str, column: str, staged_paths: list[str] | None = None) -> DataFrame:
    """Like ``stage``, in buckets of ``column``: later groupings by it don't shuffle this side. The
    folder is added to ``staged_paths``, for callers that remove it."""
    spark = df.sparkSession
    path = new_path(spark, name)
    if staged_paths is not None:
        staged_paths.append(path)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.option("compression", "zstd").option("path", path).format("parquet")
       .bucketBy(buckets, column).sortBy(column).saveAsTable(table))
    staged = spark.table(table)
    # Only the catalog's entry goes: the files are those of an external table, and ``staged`` knows them.
    spark.sql(f"DROP TABLE {table}")
    return staged


def remove_staged(staged_paths: list[str]) -> None:
    """Remove folders that this run staged and nothing will read again."""
    while staged_paths:
        system, folder = fs.FileSystem.from_uri(staged_paths.pop())
        system.delete_dir(folder)


@contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query within when it ends, not when memory is next cleaned."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def with_workers(df: DataFrame) -> DataFrame:
    """Make this package importable in the Python workers that will process ``df``."""
    ship_package(df.sparkSession)
    return df
