"""Hashed n-gram indicators of texts, and the labelled samples that classifiers are fitted on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.storage import with_workers
from tidewatch.llm.words import Words, combine, hash_words, text_slices

# The size of every weight vector, and with it of what is broadcast for scoring.
BITS = 20
DIMENSIONS = 1 << BITS

# Turns texts into keys: a text's index in the higher bits, one of its feature numbers in the lower.
# A key may come more than once.
Extractor = Callable[[pa.Array], np.ndarray]


def plain_words(words: Words, letters: Sequence[int] = ()) -> list[np.ndarray]:
    """Hashes of the words in lower case without the punctuation around them.

    For each of ``letters`` follow hashes of no more than so many letters from the start of each
    word, which inflected forms share.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    stems = [pc.utf8_slice_codeunits(plain, 0, most).dictionary_encode() for most in letters]
    return [hash_words(plain)[words.codes], *(hash_words(s.dictionary)[s.indices.to_numpy()][words.codes] for s in stems)]


def word_shapes(words: Words) -> np.ndarray:
    """Hashes of how words are written: runs of capitals, small letters and digits, and punctuation.

    A word that repeats the one before it counts as a shape of its own.
    """
    shapes = words.distinct
    for letters, shape in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, letters, shape)
    shapes = shapes.dictionary_encode()
    hashes = hash_words(shapes.dictionary)[shapes.indices.to_numpy()][words.codes]
    repeats, owners = np.zeros(len(hashes), bool), words.owners()
    repeats[1:] = (words.codes[1:] == words.codes[:-1]) & (owners[1:] == owners[:-1])
    hashes[repeats] = np.uint64(1)
    return hashes


def grams(tokens: np.ndarray, owners: np.ndarray, steps: tuple[int, ...], kind: int) -> np.ndarray:
    """Keys of each token with those ``steps`` after it, where all lie in one text."""
    offsets = (0, *steps)
    count = max(len(tokens) - offsets[-1], 0)
    inside = owners[:count] == owners[offsets[-1]:offsets[-1] + count]
    parts = [tokens[o:o + count][inside] for o in offsets]
    slots = combine(np.full(int(inside.sum()), kind, np.uint64), *parts) & np.uint64(DIMENSIONS - 1)
    return (owners[:count][inside] << BITS) | slots.astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, extract: Extractor,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``most`` usable labelled texts, picked by a hash of their ids.

    The order is that of a hash too, so the sample doesn't depend on partitioning. Rows of ``labels``
    with a null id or label are passed over.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys = np.unique(extract(part.column("text")))
                starts = np.searchsorted(keys, np.arange(part.num_rows + 1) << BITS).astype(np.int32)
                features = pa.ListArray.from_arrays(pa.array(starts), pa.array((keys & (DIMENSIONS - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), features], names=["id", "label", "features"])

    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & usable)
              .select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(most))
    texts = with_workers(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # At most ``most`` rows are broadcast, and as many are collected.
    rows = (texts.join(F.broadcast(chosen), "id").mapInArrow(featurize, "id long, label int, features array<int>").toArrow())
    ids = rows["id"].to_numpy().astype(np.int64)
    hash_order = np.lexsort((rows["label"].to_numpy(), combine(ids.view(np.uint64))))
    lists = rows["features"].combine_chunks()
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    values = lists.flatten().to_numpy()
    return [values[starts[i]:starts[i + 1]] for i in hash_order], rows["label"].to_numpy()[hash_order]


def linear_score(text: Column, weights: np.ndarray, bias: float, extract: Extractor, sizes: np.ndarray | None = None) -> Column:
    """The logistic of a linear model's margin for each text, from 0 to 1.

    ``sizes`` holds the size of each indicator where texts are scaled to unit length.
    """
    model = SparkSession.active().sparkContext.broadcast((weights.astype(np.float32), sizes))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, sizes = model.value
        margins = []
        for part in text_slices(pa.record_batch([texts], ["text"]), "text"):
            keys = extract(part.column("text"))
            if sizes is None:  # features without weight change nothing
                keys = keys[weights[keys & (DIMENSIONS - 1)] != 0]
            keys = np.unique(keys)
            owner, found = keys >> BITS, keys & (DIMENSIONS - 1)
            margins.append(np.bincount(owner, weights[found], part.num_rows).astype(np.float64))
            if sizes is not None:
                margins[-1] /= np.maximum(np.sqrt(np.bincount(owner, np.square(sizes[found]), part.num_rows)), 1e-9)
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *margins]) + bias, -500, 500))))

    return score(text.cast("string"))


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the log odds as a function of the margin, by Newton's method."""
    design = np.column_stack([margins, np.ones(len(margins))])
    # Softened labels keep the slope finite where the classes part completely.
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curve = design.T @ (design * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(curve, design.T @ (chance - target) + 1e-3 * found)
    return float(found[0]), float(found[1])
