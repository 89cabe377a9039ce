"""Streaming reads of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatch.session import job_folder
from tidewatch.sources import store
from tidewatch.sources.tables import table_path


def landed_files(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Files landing in ``folder`` as a stream, with an explicit schema. Files are taken in the
    order they land; ``pattern`` restricts the file names read."""
    reader = spark.readStream.format(fmt).schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def trigger_args(every: str | None) -> dict:
    """``every=None`` processes what has landed and stops (a bounded replay); otherwise a
    processing-time trigger."""
    return {"availableNow": True} if every is None else {"processingTime": every}


def table_source(spark: SparkSession, tables: str, name: str) -> tuple[str, str | None]:
    """Where to stream a stored table from: its own folder, or the tables' folder and the name of
    its only file, as files themselves can't be streamed."""
    path = table_path(tables, name)
    return (path, None) if store.is_folder(spark, path) else (tables, path.rsplit("/", 1)[-1])


def replay_folder(spark: SparkSession, job: str, tables: str, name: str) -> str:
    """The folder in which a job over a stored table goes on where it stopped.

    Files that were added since are processed next. If a file that the job knows was changed or
    taken away, what it made of it is void, and the job starts afresh in a new folder.
    """
    root = job_folder(spark, job, tables)
    listed = (spark.read.format("binaryFile").load(table_path(tables, name))
              .selectExpr("path", "unix_micros(modificationTime) AS modified", "length").collect())
    files = {r.path: (r.modified, r.length) for r in listed}
    last = store.read_latest(spark, f"{root}/inputs")
    known = last.collect() if last is not None else []
    run = known[0].run if known else 0
    if any(files.get(r.path) != (r.modified, r.length) for r in known):
        run += 1
    if {r.path: (r.modified, r.length) for r in known} != files:
        store.write_version(spark.createDataFrame([(run, path, *state) for path, state in files.items()],
                                                  "run int, path string, modified long, length long"), f"{root}/inputs")
    return f"{root}/run_{run}"
