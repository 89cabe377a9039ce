"""Flat token files: documents one after another, each closed by an end-of-document id.

Such files hold nothing but token ids, so where documents begin has to be found by searching for
the end id. Files are read in blocks by many tasks, each searching its block in one vectorised
comparison; a prefix scan over the blocks then carries the last end and the number of documents
into the next block, which completes documents that cross blocks, however many.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm import bpe
from tidewatch.llm.storage import remove_staged, shuffles_removed_early, stage, with_workers

BLOCK_BYTES = 16 << 20
# Shares of a corpus that are encoded one after another.
SHARES = 16
# Room for the numbers of a share's files: more than a shuffle has partitions.
FILES_PER_SHARE = 1_000_000


def _write_file(folder: str, number: str, batches: Iterable[pa.RecordBatch], id_col: str, end_id: int,
                token_bytes: int = 2) -> Iterator[pa.RecordBatch]:
    """Write the ``ids`` of ``batches`` to one file, and tell where each row went once it is written."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name, at = f"tokens-{number}.bin", 0
    end = np.array([end_id], f"<u{token_bytes}").tobytes()
    with system.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as out:
        for batch in batches:
            for ids in batch.column("ids"):
                if ids.is_valid:
                    tokens = np.frombuffer(ids.as_buffer(), "<u4")
                    if token_bytes < 4 and tokens.max(initial=0) >> (8 * token_bytes):
                        raise ValueError(f"ids need more than {token_bytes} bytes")
                    out.write(tokens.astype(f"<u{token_bytes}").tobytes())
                out.write(end)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([name] * batch.num_rows, pa.string()), pa.array(np.arange(at, at + batch.num_rows))],
                names=[id_col, "file", "document"])
            at += batch.num_rows


def write_token_files(encoded: DataFrame, folder: str, end_id: int, id_col: str = "doc_id", token_bytes: int = 2) -> DataFrame:
    """Write the ``ids`` of every row to files in ``folder``, one file per task, each closed by ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit integers (null: none); the files hold them in
    ``token_bytes`` (2 or 4), which must suffice. A repeated task writes the same file again.
    Returns where each row went: ``id_col``, ``file`` and ``document``, its number there from 0.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        yield from _write_file(folder, f"{TaskContext.get().partitionId():06d}", batches, id_col, end_id, token_bytes)

    rows = with_workers(encoded).select(id_col, "ids")
    return stage(rows.mapInArrow(write, f"`{id_col}` long, file string, document long"), "token_file_rows")


def _block_writer(folder: str, first_file: int, end_id: int) -> Callable[[pa.Table], pa.Table]:
    """Writes each block of a task to a file that bears the task's number; blocks after the first add their own."""
    written = []  # every task unpickles a list of its own

    def write(encoded: pa.Table) -> pa.Table:
        from pyspark import TaskContext

        number = f"{first_file + TaskContext.get().partitionId():06d}" + (f"-{len(written)}" if written else "")
        written.append(number)
        return pa.Table.from_batches(_write_file(folder, number, encoded.to_batches(), "id", end_id))

    return write


def export_documents(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, shares: int = SHARES) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files in ``folder``; returns where each went, as ``write_token_files`` does.

    The corpus is encoded a share at a time, and what a share was encoded with is removed before the
    next, so that beside the files themselves only a fraction of the encoder's scratch space is taken.
    The processes that encode a block of documents also write its file, so that their ids never leave them.
    """
    shares = max(1, min(shares, docs.rdd.getNumPartitions()))  # a table of few splits needs few
    definition = docs.sparkSession.sparkContext.broadcast(bpe.read_definition(tokenizer_path))
    written, staged_paths = [], []
    with shuffles_removed_early(docs.sparkSession):
        for share in range(shares):
            own = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(shares)) == share)
            places = bpe.encode(own, tokenizer_path, staged_paths=staged_paths, finish=_block_writer(folder, share * FILES_PER_SHARE, end_id),
                                finished="id long, file string, document long", definition=definition)
            written.append(stage(places, "token_file_rows"))
            remove_staged(staged_paths)
    return functools.reduce(DataFrame.union, written)


def count_tokens(spark: SparkSession, folder: str, end_id: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every document in the token files of ``folder``.

    Tokens are little-endian unsigned integers of ``token_bytes`` (2 or 4). Returns ``file``,
    ``document`` (from 0), ``start`` (tokens of the file before it) and ``n_tokens`` without the end
    id. Tokens after a file's last end id are a document too; empty files hold none. Where a file is
    cut off within a token, that token doesn't count.
    """
    if block_bytes % token_bytes:
        raise ValueError("a block must hold whole tokens")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, block in zip(*(batch.column(c).to_pylist() for c in ("path", "tokens", "block")), strict=True):
                first = block * block_bytes // token_bytes
                held = min(block_bytes // token_bytes, tokens - first)
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    data = source.read_at(held * token_bytes, first * token_bytes)
                ends = np.flatnonzero(np.frombuffer(data, f"<u{token_bytes}") == end_id) + 1 + first
                if first + held == tokens and (not len(ends) or ends[-1] < tokens):
                    ends = np.append(ends, tokens + 1)  # as if the file closed its last document
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))],
                                                 names=["path", "block", "ends"])

    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / token_bytes).alias("tokens")).where("tokens > 0")
    last = F.floor((F.col("tokens") * token_bytes - 1) / block_bytes)
    blocks = with_workers(files).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    found = stage(blocks.repartition("path", "block").mapInArrow(search, "path string, block long, ends array<long>"), "token_file_ends")
    # The scan over a file's blocks sees two numbers of each, not the ends themselves.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "block", F.size("ends").alias("closed"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = sums.select("path", "block", F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("documents"),
                          F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(0)).alias("carried"))
    # Ends are paired with starts before they become rows, which then hold two numbers each.
    starts = F.slice(F.concat(F.array("carried"), "ends"), 1, F.size("ends"))
    return (found.join(carried, ["path", "block"])
            .select("path", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("number", "found"))
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("documents") + F.col("number")).alias("document"),
                    "found.start", (F.col("found.end") - F.col("found.start") - 1).alias("n_tokens")))
