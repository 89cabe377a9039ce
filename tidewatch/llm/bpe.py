"""Byte-pair encoding of a whole corpus through a table of its distinct words.

Merges never cross white space, so a text's ids are the ids of its words in order. The corpus is
first turned into word codes, block by block; the blocks' vocabularies then meet in one table, in
which each distinct word is encoded once, however often it occurs, and its ids return to every
block that holds the word. A block's texts are finally written out by position. Texts are split
only once, and what is shuffled is the vocabularies, never the texts or their ids.

The tokenizer is a file of the ``tokenizers`` library whose pre-tokenizer separates words at
white space and whose normalizer lower-cases; the result equals ``encode(text,
add_special_tokens=False)`` with truncation and padding off.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.storage import stage_bucketed, with_workers
from tidewatch.llm.words import Words, ragged_take, split_words, text_slices

# Bytes of text behind one block of word codes: large enough that words repeat within a block,
# small enough that a task holds several times as much.
BLOCK_BYTES = 32 << 20
# Ids written out or decoded at a time.
SLICE_IDS = 1 << 17

# The codes of a text's words, most frequent word first, have their lowest bytes in one column and
# the rest in another: each compresses to about its entropy. A block's first row lists its words.
_BLOCKS = "block long, id long, low binary, high binary, words array<string>"
# Codes of a block in ascending order, as steps from one to the next, with the number of ids of each
# and the ids: flat integers, as narrow as their values allow.
_VOCABULARY = "block long, words long, steps binary, lengths binary, ids binary"
# A word's place is its block and, in the lower 32 bits, its code.
CODES = 1 << 32


@functools.lru_cache(maxsize=4)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def slices(starts: np.ndarray, most: int = SLICE_IDS) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` values together; one larger row stands alone."""
    cuts = np.flatnonzero(np.diff(starts[:-1] // most)) + 1
    edges = [0, *cuts.tolist(), len(starts) - 1]
    return ((a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a)


def read_definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as source:
        return source.read()


def separable_words(texts: pa.Array) -> pa.Array:
    """Lower-case ASCII letters and part punctuation from the letters before it.

    Neither changes the ids, and both leave far fewer distinct words. Texts that may spell a
    special token, which must stay in one piece and in its case, are left alone. So are texts with
    a combining mark after a capital: some marks compose only with the small letter, and the
    tokenizer composes before it lower-cases.
    """
    texts = pc.fill_null(texts, "")
    parted = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([!-/:-@\[-`{-~])", r"\1 \2")
    return pc.if_else(pc.match_substring_regex(texts, r"<\||[A-Z]\p{M}"), texts, parted)


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each run ``values[starts[i]:starts[i + 1]]``."""
    edges = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))])


def flat_values(rows: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(pc.fill_null(rows, b"").to_pylist()), kind)


def narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def widened(row: pa.Scalar, count: int) -> np.ndarray:
    """The ``count`` integers that ``narrow`` made as many bytes of."""
    return np.frombuffer(row.as_buffer(), f"u{row.as_buffer().size // count}").astype(np.int64) if count else np.zeros(0, np.int64)


def _coded(block: int, ids: list[pa.Array], parts: list[Words]) -> Iterator[pa.RecordBatch]:
    """A block's rows, a slice at a time; ``parts`` is used up."""
    words = pa.chunked_array([pa.DictionaryArray.from_arrays(p.codes, p.distinct) for p in parts]).unify_dictionaries()
    starts = [p.starts for p in parts]
    parts.clear()
    distinct, indices = words.chunk(0).dictionary, [chunk.indices for chunk in words.chunks]
    del words
    frequent = np.argsort(-sum(np.bincount(i.to_numpy(), minlength=len(distinct)) for i in indices), kind="stable")
    ranks = np.empty(len(distinct), np.int32)
    ranks[frequent] = np.arange(len(distinct))
    low, high = (ranks & 0xFF).astype(np.uint8), (ranks >> 8).astype("<u2" if len(distinct) <= 1 << 24 else "<i4")
    listed = distinct.take(pa.array(frequent))
    for own_ids, own_starts, codes in zip(ids, starts, indices, strict=True):
        edges = np.full(len(own_ids) + 1, len(listed), np.int32)
        edges[0] = 0
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(own_ids), block)), own_ids, binary_rows(low[codes], own_starts), binary_rows(high[codes], own_starts),
            pa.ListArray.from_arrays(pa.array(edges), listed)], names=["block", "id", "low", "high", "words"])
        listed = listed.slice(0, 0)


def code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn texts into codes of their block's distinct words."""
    from pyspark import TaskContext

    block, held, ids, parts = TaskContext.get().partitionId() << 10, 0, [], []
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids.append(part.column("id"))
            parts.append(split_words(separable_words(part.column("text"))))
            held += part.column("text").nbytes
            if held >= BLOCK_BYTES:
                yield from _coded(block, ids, parts)
                block, held, ids, parts = block + 1, 0, [], []
                pa.default_memory_pool().release_unused()
    if parts:
        yield from _coded(block, ids, parts)
        pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           staged_paths: list[str] | None = None, finish: Callable[[pa.Table], pa.Table] | None = None,
           finished: str = "id long, ids binary", definition: Broadcast | None = None) -> DataFrame:
    """Encode every text: one row (``id_col``, ``ids`` binary) per input row.

    ``ids`` holds little-endian unsigned 32-bit integers, as flat token files do. Null and empty
    texts get none. Repeated rows and rows with a null id are encoded like any other. Other columns
    of ``docs``, whatever their names, are neither read nor returned. The folder of word codes that the
    result is read from is added to ``staged_paths``.

    ``finish`` takes the encoded rows (``id``, ``ids``) of a block in the process that made them, and
    returns rows of the schema ``finished`` in their place. A further Python step would need a second
    process beside each of these. Callers that encode many times broadcast the
    tokenizer's ``definition`` once, as every executor keeps a copy of each broadcast on its disk.
    """
    if definition is None:
        definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            encoded = _tokenizer(definition.value).encode_batch_fast(words.dictionary.to_pylist(), add_special_tokens=False)
            ids = [word.ids for word in encoded]
            word_starts = np.cumsum([0, *map(len, ids)])
            word_ids = np.fromiter(itertools.chain.from_iterable(ids), "<u4", count=int(word_starts[-1]))
            order = np.argsort(batch.column("place").to_numpy())
            blocks, codes = np.divmod(batch.column("place").to_numpy()[order], CODES)
            flat, places = ragged_take(word_ids, word_starts, words.indices.to_numpy()[order])
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(blocks)]])
            steps = np.diff(codes, prepend=0)
            steps[cuts[:-1]] = codes[cuts[:-1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(blocks[cuts[:-1]]), pa.array(np.diff(cuts)), binary_rows(narrow(steps), cuts), binary_rows(narrow(np.diff(places)), cuts),
                binary_rows(narrow(flat), places[cuts])], names=["block", "words", "steps", "lengths", "ids"])

    def by_position(texts: pa.Table, vocabulary: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        codes, lengths, ids = [], [], []
        for count, *row in zip(vocabulary["words"].to_pylist(), vocabulary["steps"], vocabulary["lengths"], vocabulary["ids"], strict=True):
            codes.append(np.cumsum(widened(row[0], count)))
            lengths.append(widened(row[1], count))
            ids.append(widened(row[2], int(lengths[-1].sum())).astype("<u4"))
        order = np.argsort(np.concatenate([np.zeros(0, np.int64), *codes]))
        listed = np.concatenate([[0], *lengths]).cumsum()
        word_ids, word_starts = ragged_take(np.concatenate([np.zeros(0, "<u4"), *ids]), listed, order)
        sizes = pc.binary_length(texts["low"]).to_numpy().astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        written = []
        for a, b in slices(starts):
            part = texts.slice(a, b - a)
            high = flat_values(part["high"], "<u2" if len(order) <= 1 << 24 else "<i4")
            codes = flat_values(part["low"], np.uint8) + (high.astype(np.int32) << 8)
            ids, places = ragged_take(word_ids, word_starts, codes)
            written.append(binary_rows(ids, places[starts[a:b + 1] - starts[a]]))
        encoded = pa.table({"id": texts["id"], "ids": pa.chunked_array(written, pa.binary())})
        return finish(encoded) if finish else encoded

    texts = with_workers(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = stage_bucketed(texts.mapInArrow(code_blocks, _BLOCKS), "word_codes", "block", staged_paths)
    words = blocks.where(F.size("words") > 0).select("block", F.posexplode("words").alias("code", "word"))
    words = words.select("word", (F.col("block") * CODES + F.col("code")).alias("place"))
    # Equal words lie side by side in one task, so that each is encoded once.
    vocabulary = words.repartition("word").sortWithinPartitions("word").mapInArrow(encode_words, _VOCABULARY)
    encoded = (blocks.select("block", "id", "low", "high").groupBy("block").cogroup(vocabulary.groupBy("block"))
               .applyInArrow(by_position, finished))
    return encoded.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``: the pieces of ``ids`` joined as ``decode(ids, skip_special_tokens=False)`` does.

    The pieces come from the tokenizer's id-to-piece table, whose size the vocabulary fixes. The
    tokenizer must have no decoder of its own, so that pieces are joined by single spaces.
    """
    definition = read_definition(tokenizer_path)
    if json.loads(definition).get("decoder") is not None:
        raise ValueError("only tokenizers without a decoder are supported")

    tokenizer = _tokenizer(definition)
    table = pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False) // 4
            starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            for a, b in slices(starts):
                part = batch.slice(a, b - a)
                ids = flat_values(part.column("ids"), "<u4")
                spelled = pa.ListArray.from_arrays(pa.array((starts[a:b + 1] - starts[a]).astype(np.int32)), table.take(pa.array(ids)))
                yield pa.RecordBatch.from_arrays([part.column(id_col), part.column("ids"), pc.binary_join(spelled, " ")],
                                                 names=[id_col, "ids", "decoded"])

    rows = with_workers(encoded).select(id_col, "ids")
    return rows.mapInArrow(join_pieces, f"`{id_col}` long, ids binary, decoded string")
