"""Vectorised word splitting for Arrow batches of texts, shared by the text operators.

A batch of texts becomes one flat array of word codes, the distinct words behind the codes and
each text's slice of the array. Work per distinct word (hashing, encoding, describing its shape)
is then done once and spread over the occurrences with NumPy, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds the memory of a task
# whatever the size of the batches that Spark hands over. One longer text is a slice of its own.
SLICE_BYTES = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of a run of texts: ``distinct[codes[starts[i]:starts[i + 1]]]`` is text i."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word occurrence, the same in every process."""
        return hash_words(self.distinct)[self.codes]

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1, dtype=np.int64), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """Split texts on the six ASCII white-space characters; null and empty texts have no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    filled = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    encoded = pc.dictionary_encode(flat.filter(filled))
    return Words(encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary, kept[starts])


def hash_words(words: pa.Array) -> np.ndarray:
    if not len(words):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.asarray(words.to_pylist(), dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes; their order matters."""
    total = np.zeros_like(parts[0])
    for part in parts:
        total = (total + part) * _MIX
        total ^= total >> np.uint64(29)
    return mix(total)


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // most
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]])
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


def ragged_take(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[starts[r]:starts[r + 1]]`` over rows; also where each piece starts."""
    lengths = (starts[1:] - starts[:-1])[rows]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    first = ends - lengths
    index = np.arange(total) + np.repeat(starts[:-1][rows] - first, lengths)
    return values[index], np.concatenate([first, [total]]).astype(np.int64)
