"""The operators applied to whole stored tables: each job takes (spark, tables_dir).

Jobs read ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding, label) and reduce texts, ids and spans to digests where the result would
otherwise be as large as the corpus.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import bpe, exact_dedup, fill_in_middle, minhash_dedup, packing, quality, secrets, sharding, token_files, toxicity, vector_dedup
from tidewatch.llm.storage import new_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# The word tokenizer's ids end at 49,407: they fit 16 bits, and the next number is free to close a document.
END_IN_FILES = 49_408

# Labelled documents that are never learnt from: those whose checksum leaves this remainder.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
SHARDS = 40
GOOD_QUALITY = 0.7
TOXIC = 0.5


def result_sql(name: str) -> str:
    """The DuckDB statement of what a query returns, for those whose result SQL can state."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of ids and text."""
    encoded = bpe.encode(documents(spark, tables_dir), tokenizer_file())
    decoded = bpe.decode(encoded, tokenizer_file())
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; a row per document piece."""
    encoded = bpe.encode(documents(spark, tables_dir), tokenizer_file())
    pieces = packing.cut_documents(encoded, END_OF_DOCUMENT)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    groups = exact_dedup.duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return minhash_dedup.near_duplicates(documents(spark, tables_dir), words=4)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model fitted on part of the labelled ones."""
    docs, held = documents(spark, tables_dir), held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)
    model = quality.fit_quality(docs, labels(spark, tables_dir), ~held)
    scored = docs.select("doc_id", held.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model fitted on part of the labelled ones."""
    docs, held = documents(spark, tables_dir), held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    weights = toxicity.fit_toxicity(docs, labels(spark, tables_dir), ~held)
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.toxicity_score(F.col("text"), weights).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts by kind, a digest of the formal ones, and all spans."""
    found = secrets.find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    formal = F.filter("secrets", lambda span: span["kind"] != secrets.RANDOM)
    counts = [F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.listed(formal), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal bytes; each has its own place in its shard."""
    dealt = sharding.shard_documents(documents(spark, tables_dir), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return vector_dedup.near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents around a gap and back: where they were cut, and digests of both texts."""
    made = fill_in_middle.restore(fill_in_middle.fill_in_middle(documents(spark, tables_dir)))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def export_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to flat token files; each document's tokens and place, as a scan of the files finds them."""
    folder = new_path(spark, "token_files")
    places = token_files.export_documents(documents(spark, tables_dir), tokenizer_file(), folder, END_IN_FILES)
    # A few blocks become as many rows as there are documents, too many to broadcast.
    counts = token_files.count_tokens(spark, folder, END_IN_FILES).hint("merge")
    return places.join(counts, ["file", "document"]).select("doc_id", "n_tokens", "file", "document", "start")
