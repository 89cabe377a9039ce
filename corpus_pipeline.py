"""Turns a table of raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and read again
as the next stage's documents. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import bpe, exact_dedup, minhash_dedup, packing, quality, queries, secrets
from tidewatch.llm.storage import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones rejects."""
    learnt = ~queries.held_out(queries.QUALITY_FOLDS, queries.QUALITY_HELD_OUT)
    model = quality.fit_quality(docs, queries.labels(spark, tables_dir), learnt)
    return docs.where(quality.quality_score(F.col("text"), model) >= queries.GOOD_QUALITY)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for the case of A-Z."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return minhash_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials and count the characters anew; every document stays."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece, with its ids, its place in a training sequence.

    ``packing.assemble`` puts the sequences of the result together.
    """
    pieces = packing.cut_documents(bpe.encode(docs, queries.tokenizer_file()), queries.END_OF_DOCUMENT)
    return packing.pack_with_ids(pieces)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = queries.documents(spark, tables_dir)
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
