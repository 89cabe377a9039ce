"""Typed scans of the stored tables.

Every table is read with an explicit schema, so a missing field is NULL instead of a
schema-inference surprise, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import schemas
from tidewatch.functions.time import parse_utc_timestamp, utc_date


FILE_FORMATS = {"parquet", "json", "orc", "csv", "avro", "text"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Full scan of one stored table with its declared schema and an optional projection.

    ``fmt`` may be a file format (``root`` is then a folder holding ``<name>.parquet`` or a
    ``<name>`` folder of files) or any connector on the classpath, which is configured through
    ``options`` and told the table name as its ``collection``. The projection is applied
    before any other work so only those columns are read.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        df = reader.load(table_path(root, name))
    elif fmt in FILE_FORMATS:
        df = reader.load(f"{root.rstrip('/')}/{name}")
    else:
        df = reader.options(**{"collection": name, **(options or {})}).load()
    if columns:
        df = df.select(*columns)
    return df


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """The document store with a typed ingestion time and its UTC calendar date.

    Both stored time forms parse; anything else becomes NULL rather than failing the job.
    """
    docs = scan_table(spark, root, "articles")
    return docs.select(
        "doc_id", "text", "language",
        parse_utc_timestamp(F.col("ts")).alias("ts"),
        utc_date(F.col("ts")).alias("date"),
        "cleaned_tokens", "source",
    )

