"""Training texts for filling gaps: a document's middle moves behind its suffix.

Each text is cut in two places. Where a byte goes then depends only on the part it lies in, so a
whole batch of texts is rearranged at once: the cuts are scanned for in the batch's bytes, a
difference array holds how far the parts move, its running sum gives every byte its place, and one
scatter writes all outputs. The way back finds the sentinels and gathers the bytes from their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.storage import with_workers
from tidewatch.llm.words import text_slices

# Each is written before its part.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a sentinel
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Bytes of text rearranged at a time, and places worked out at a time within them.
SLICE_BYTES, WINDOW = 4 << 20, 1 << 18


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the end of the last)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def as_texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def places(edges: np.ndarray, targets: np.ndarray, total: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``total`` bytes belongs if the part that starts at ``edges[i]`` moves to ``targets[i]``.

    Edges ascend from 0; empty parts share theirs with the part that follows.
    """
    steps = np.diff(targets - edges, prepend=0)
    shift = 0
    for at in range(0, total, WINDOW):
        end = min(at + WINDOW, total)
        first, last = np.searchsorted(edges, [at, end])
        jumps = np.zeros(end - at, np.int64)
        np.add.at(jumps, edges[first:last] - at, steps[first:last])
        jumps[0] += shift
        shifts = np.cumsum(jumps)
        shift = int(shifts[-1])
        yield slice(at, end), shifts + np.arange(at, end)


def cut_places(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of code points up to and including each byte; continuation bytes add none."""
    return np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)


def rearrange(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    """Cut and reorder texts by four random numbers each."""
    data, starts = text_bytes(texts)
    seen = cut_places(data, starts)
    before = np.concatenate([[0], seen])[starts].astype(np.int64)
    n = np.diff(before)
    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    marked = pc.match_substring_regex(pc.fill_null(texts, ""), "<[PSM]>").to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[2] % 100 >= 100 - plain_percent)
    suffix_first = draws[3] % 100 < suffix_first_percent

    # Where prefix, middle and suffix start in the source. A plain text is all prefix.
    middle, suffix = (np.where(plain, starts[1:], np.searchsorted(seen, before[:-1] + cut + 1)) for cut in cuts)
    edges = np.stack([starts[:-1], middle, suffix], axis=1)
    sizes = np.diff(np.concatenate([edges, starts[1:, None]], axis=1), axis=1)
    mark = np.where(plain, 0, MARK)
    out_starts = np.concatenate([[0], np.cumsum(sizes.sum(axis=1) + 3 * mark)])
    first = out_starts[:-1] + mark
    second = first + np.where(suffix_first, sizes[:, 2], sizes[:, 0]) + mark
    last = out_starts[1:] - sizes[:, 1]
    swapped = suffix_first & ~plain
    targets = np.stack([np.where(swapped, second, first), last, np.where(swapped, first, second)], axis=1)

    out = np.empty(out_starts[-1], np.uint8)
    for part, target in places(edges.ravel(), targets.ravel(), len(data)):
        out[target] = data[part]
    for column, sentinel in enumerate((PREFIX, MIDDLE, SUFFIX)):
        out[targets[~plain, column][:, None] + np.arange(-MARK, 0)] = np.frombuffer(sentinel, np.uint8)
    form = np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
    return pa.RecordBatch.from_arrays(
        [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[0], mask=plain), pa.array(cuts[1] - cuts[0], mask=plain),
         as_texts(out, out_starts)], names=["n_chars", "form", "prefix_chars", "middle_chars", "output"])


def put_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The source texts of rearranged ones, from nothing but the outputs and their forms."""
    data, starts = text_bytes(outputs)
    plain = pc.equal(forms, PLAIN).to_numpy(zero_copy_only=False)
    suffix_first = pc.equal(forms, SUFFIX_FIRST).to_numpy(zero_copy_only=False)[~plain]
    opened = np.flatnonzero(data[:-2] == PREFIX[0]) if len(data) > 2 else np.zeros(0, np.int64)
    opened = opened[(data[opened + 2] == PREFIX[2]) & np.isin(data[opened + 1], np.frombuffer(b"PSM", np.uint8))]
    owner, end_owner = (np.searchsorted(starts, opened + i, side="right") - 1 for i in (0, 2))
    # Texts that hold a sentinel of their own are plain, so the others have exactly three.
    opened = opened[(owner == end_owner) & ~plain[owner]].reshape(-1, 3)

    sources = np.repeat(starts[:-1, None], 3, axis=1)
    sizes = np.stack([np.diff(starts), np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)], axis=1)
    parts = opened + MARK  # in the order in which the output has them: the middle is last
    lengths = np.concatenate([opened[:, 1:], starts[1:][~plain][:, None]], axis=1) - parts
    order = np.where(suffix_first[:, None], [1, 2, 0], [0, 2, 1])
    sources[~plain], sizes[~plain] = np.take_along_axis(parts, order, axis=1), np.take_along_axis(lengths, order, axis=1)

    restored_starts = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    edges = np.concatenate([[0], np.cumsum(sizes.ravel())[:-1]]) if len(plain) else np.zeros(0, np.int64)
    restored = np.empty(restored_starts[-1], np.uint8)
    for part, source in places(edges, sources.ravel(), len(restored)):
        restored[part] = data[source]
    return as_texts(restored, restored_starts)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every text around a gap of random place and length.

    The random numbers come from the SHA-256 digest of the seed and the row's id, so a document is
    always cut alike. Returns a row per input row: ``id_col``, ``n_chars`` (code points), ``form``
    (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``), ``prefix_chars``,
    ``middle_chars`` and ``output``. Plain texts, of which the two counts are null, stay as they are: a
    share of ``plain_percent``, and all that are null, empty or spell a sentinel. Rows with a null id
    share their random numbers. Other columns are not read.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                draws = [part.column(f"draw{i}").to_numpy() for i in range(4)]
                made = rearrange(part.column("text"), draws, plain_percent, suffix_first_percent)
                yield pa.RecordBatch.from_arrays([part.column("id"), *made.columns], names=[id_col, *made.schema.names])

    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    rows = with_workers(docs).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    return rows.select("id", "text", *draws).mapInArrow(
        transform, f"`{id_col}` long, n_chars long, form string, prefix_chars long, middle_chars long, output string")


def restore(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, the text from which ``output`` was made, to a result of ``fill_in_middle``."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output", SLICE_BYTES):
                yield part.append_column("restored", put_back(part.column("output"), part.column("form")))

    kept = with_workers(rearranged).drop("restored")
    return kept.mapInArrow(rebuild, T.StructType([*kept.schema, T.StructField("restored", T.StringType())]))
