"""Versioned tables and idempotent appends on plain Parquet.

A replaced table (published topics, a backfilled document store) is written as a new
version folder; readers take the highest version whose write committed (it has a
``_SUCCESS`` marker), so they see the old or the new table, never a mix. Nothing is
overwritten or deleted: a rerun of the same version finds it committed and skips it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import checkpoint_root

_VERSION_DIR = re.compile(r"^v(\d{12})_[0-9a-f]{8}$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, folder) of every committed version, oldest first."""
    fs, jpath, jvm = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _VERSION_DIR.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), f"{root.rstrip('/')}/{name}"))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def write_version(df: DataFrame, root: str, version: int | None = None) -> tuple[int, str]:
    """Write ``df`` as a new version of the table at ``root``.

    With an explicit ``version`` (a stream batch id, say) a committed copy of that version is
    kept and the write skipped, which makes replays idempotent.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    if version is not None:
        for v, path in versions:
            if v == version:
                return v, path
    else:
        version = (versions[-1][0] + 1) if versions else 0
    path = f"{root.rstrip('/')}/v{version:012d}_{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return version, path


_PARTITION = "part string, n long, content decimal(38,0), folder string"


def refresh_partitions(rows: DataFrame, part: Column, rule: str, made: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Keep ``made(rows)`` as a table at ``root`` and rewrite only the partitions whose rows changed.

    ``made`` works row by row. ``part`` is a short text without slashes, a date, say; ``rule`` tells what
    else the result depends on. A version of the table is a list of partitions with their folders,
    published last: readers see the old or the new table whole, and a run that breaks off changes
    nothing. The list has a row per partition, and the driver reads it.
    """
    spark, result = rows.sparkSession, made(rows)
    known = read_latest(spark, f"{root}/versions")
    before = {r.part: r for r in known.collect()} if known is not None else {}
    content = F.sum(F.xxhash64(F.lit(rule), *rows.columns).cast("decimal(38,0)")).cast("decimal(38,0)")
    now = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), content.alias("content")).collect()
    changed = {r.part for r in now if r.part not in before or (before[r.part].n, before[r.part].content) != (r.n, r.content)}
    folder = f"{root}/data/{uuid.uuid4().hex}"
    if changed:
        made(rows.where(part.isin(sorted(changed)))).withColumn("part", part).write.partitionBy("part").parquet(folder)
    listed = [(r.part, r.n, r.content, f"{folder}/part={r.part}" if r.part in changed else before[r.part].folder) for r in now]
    if changed or before.keys() != {r.part for r in now}:
        write_version(spark.createDataFrame(listed, _PARTITION), f"{root}/versions")
    return spark.read.schema(result.schema).parquet(*(r[3] for r in listed)) if listed else result.limit(0)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once, compressed, under the checkpoint folder and return it as a scan of what was
    written. Lazily evaluated results may still read it when a job has ended, so it stays."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tidewatch/staged/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staged inputs, say). Never call it on a path
    that came from an argument, a setting or the data."""
    fs, jpath, _ = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    latest = latest_version(spark, root)
    return spark.read.parquet(latest[1]) if latest else None


def append_new_rows(rows: DataFrame, target: str, keys: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows whose ``keys`` are not yet in ``target``; returns the rows appended.

    Only the target's partitions that the new rows touch are read: their partition values
    (a handful of languages and days per batch) are collected and used as partition filters,
    so the anti-join never scans the whole store.
    """
    spark = rows.sparkSession
    partition_by = partition_by or []
    fresh = rows
    if path_exists(spark, target):
        existing = spark.read.schema(rows.schema).parquet(target).select(*partition_by, *keys)
        touched = rows.select(*partition_by).distinct().collect() if partition_by else []
        for i, column in enumerate(partition_by):
            values = {r[i] for r in touched}
            keep = F.col(column).isin(sorted(v for v in values if v is not None))
            if None in values:
                keep = keep | F.col(column).isNull()
            existing = existing.where(keep)
        fresh = rows.join(existing, [*partition_by, *keys], "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return fresh


def new_run_id() -> str:
    return uuid.uuid4().hex

