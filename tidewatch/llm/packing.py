"""Packing documents into training sequences of a fixed length, with little padding.

Tokenized documents longer than a sequence are cut into pieces. Pieces are dealt at random into
packing groups of bounded size, each packed by one task in best-two-fit fashion: a sequence is
filled greedily with the longest pieces that fit, then its smallest piece gives way to two
unpacked pieces that fill the gap it leaves more tightly. Only lengths decide, so ids need not
travel unless the caller keeps their column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.storage import stage, stage_bucketed, with_workers

CAPACITY = 4096
# Pieces packed by one task at a time. Each group ends with at most one badly filled sequence for
# thousands of full ones, so larger groups would gain almost nothing.
GROUP_PIECES = 50_000
# Pieces whose ids are stored and handled together, at most 32 MB of them. A power of two.
CHUNK_PIECES = 2_048


def cut_documents(encoded: DataFrame, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """Close each document with ``end_id`` and cut those longer than ``capacity`` into pieces.

    Takes ``id_col`` and ``ids``, little-endian unsigned 32-bit integers (null: none). Returns
    ``id_col``, ``piece`` (from 0), ``start`` (the document's ids before the piece), ``length``
    and the piece's ``ids``.
    """
    closed = F.concat(F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(4, "little")))
    whole = encoded.select(F.col(id_col), closed.alias("ids"))
    last = F.floor((F.octet_length("ids") / 4 - 1) / capacity).cast("int")
    pieces = whole.select(id_col, "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    part = F.substring("ids", F.col("piece") * (4 * capacity) + 1, F.lit(4 * capacity))
    return pieces.select(id_col, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length(part) / 4).cast("long").alias("length"), part.alias("ids"))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign every length to a bin of ``capacity``; returns bin numbers and offsets.

    Pieces of equal length are interchangeable, so the search runs over counts by length.
    """
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(counts)
    taken = np.zeros(capacity + 1, np.int64)
    left = counts.tolist()
    # Bit n is set while pieces of length n are left, so the longest that fits is one bit_length away.
    present = sum(1 << size for size in np.flatnonzero(counts).tolist())

    def longest(most: int) -> int:
        return max((present & ((2 << most) - 1)).bit_length() - 1, 0)

    def take(size: int, by: int = 1) -> None:
        nonlocal present
        left[size] -= by
        present = present | (1 << size) if left[size] else present & ~(1 << size)

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bin_number, remaining = 0, len(lengths)
    while remaining:
        chosen, gap = [], capacity
        while gap and (size := longest(gap)):
            chosen.append(size)
            take(size)
            gap -= size
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            room = gap + smallest
            best, first = (0, smallest), longest(room - 1)
            while 2 * first >= room and first and sum(best) < room:
                take(first)
                second = longest(room - first)
                take(first, -1)
                if second and first + second > sum(best):
                    best = (first, second)
                first = longest(first - 1) if first > 1 else 0
            if best[0]:
                chosen[-1:] = best
                take(smallest, -1)
                take(best[0])
                take(best[1])
        offset = 0
        for size in chosen:
            row = order[ends[size] - counts[size] + taken[size]]
            taken[size] += 1
            bins[row], offsets[row] = bin_number, offset
            offset += size
        remaining -= len(chosen)
        bin_number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` column.

    Lengths run from 1 to ``capacity``. All columns of ``pieces`` are kept; columns that already
    bear one of the two names are replaced. Sequence ids are distinct, not consecutive.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "packing_group")]
    pieces = stage(with_workers(pieces).select(*kept), "pieces")
    total = pieces.select(F.count("*")).first()[0]
    groups = max(1, -(-total // group_pieces))

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        bins, offsets = best_two_fit(rows["length"].to_numpy().astype(np.int64), capacity)
        sequence = (rows["packing_group"][0].as_py() << 32) + bins
        return rows.drop_columns(["packing_group"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offsets))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long"))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("packing_group").applyInArrow(pack_group, schema)


def pack_with_ids(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Like ``pack``, for pieces whose other columns, such as ``ids``, are large.

    The pieces are written once, in chunks. Only their lengths are packed, and the places found for
    them return to the chunks, so that ids are never shuffled. The names ``packing_key`` and
    ``packing_chunk`` are taken; columns that bear them are left out.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "packing_group", "packing_key", "packing_chunk")]
    # Numbers of different tasks lie 2**33 apart, so a chunk holds pieces of one task.
    keyed = with_workers(pieces).select(*kept, F.monotonically_increasing_id().alias("packing_key"))
    chunk = F.floor(F.col("packing_key") / CHUNK_PIECES).alias("packing_chunk")
    chunks = stage_bucketed(keyed.select("*", chunk), "piece_chunks", "packing_chunk")
    places = pack(chunks.select("packing_key", "length"), capacity, group_pieces).select(chunk, "packing_key", "sequence_id", "offset")

    def put(pieces: pa.Table, places: pa.Table) -> pa.Table:
        pieces, places = pieces.sort_by("packing_key"), places.sort_by("packing_key")
        return pieces.select(kept).append_column("sequence_id", places["sequence_id"]).append_column("offset", places["offset"])

    schema = T.StructType([*pieces.select(*kept).schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return chunks.groupBy("packing_chunk").cogroup(places.groupBy("packing_chunk")).applyInArrow(put, schema)


def assemble(packed: DataFrame) -> DataFrame:
    """Put the packed pieces' ``ids`` together: one row (``sequence_id``, ``ids``) per sequence."""
    pieces = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    return pieces.select("sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
