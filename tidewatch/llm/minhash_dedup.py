"""Near-duplicate documents by tensored MinHash banding, confirmed on whole shingle sets.

Two small collections of bands are computed per document. Table keys combine each band of the
first collection with each of the second, so 20 bands of two minimums (40 hashes) serve 100 tables
of four, which would otherwise take 400. At a similarity of 0.8 a pair shares at least one table
with probability 0.99993.

Documents that share table keys, directly or through others, form a family; only members of
families (a small part of a corpus) have their texts compared. Each family is compared exactly,
in one task if it is small and in pairs of blocks if it is large, and no pairs are written: a
task returns for each document one link into its part of the component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.graph import connected_components
from tidewatch.llm.storage import stage, with_workers
from tidewatch.llm.words import combine, mix, split_words, text_slices

WORDS = 5
PERCENT = 80
BANDS = 10  # in each of the two collections
ROWS = 2  # minimums in a band
# What one task compares at a time. Larger families are split into blocks of half of it.
GROUP_DOCUMENTS = 1_000
GROUP_SHINGLES = 1_000_000

_PROFILE = "id long, n_shingles long, content long, first array<long>, second array<long>"


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles.

    A-Z are lower-cased first. A text with fewer words is one shingle; one without words has none.
    """
    split = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = split.hashes()
    count = max(len(hashes) - words + 1, 0)
    shingles = combine(*(hashes[i:i + count] for i in range(words)))
    sets = []
    for start, end in zip(split.starts[:-1], split.starts[1:], strict=True):
        if end - start >= words:
            sets.append(np.unique(shingles[start:end - words + 1]))
        else:
            sets.append(combine(*hashes[start:end].reshape(-1, 1)) if end > start else hashes[:0])
    return sets


def profile(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Per document: the size of its shingle set, a hash of the whole set, and both collections."""
    factors = np.random.default_rng(17).integers(0, 2**63, 2 * bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = shingle_sets(part.column("text"), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = np.flatnonzero(sizes)
            content, keys = np.zeros(len(sets), np.uint64), np.zeros((len(sets), 2 * bands), np.uint64)
            if len(filled):
                flat = np.concatenate([sets[i] for i in filled])
                starts = np.cumsum(sizes[filled]) - sizes[filled]
                content[filled] = np.add.reduceat(mix(flat), starts)
                least = [np.minimum.reduceat(flat * f, starts) for f in factors]
                for band in range(2 * bands):
                    own = least[band * rows:(band + 1) * rows]
                    keys[filled, band] = combine(np.full(len(filled), band, np.uint64), *own)

            def collection(columns: np.ndarray) -> pa.Array:
                return pa.FixedSizeListArray.from_arrays(pa.array(columns.reshape(-1).view(np.int64)), bands).cast(pa.list_(pa.int64()))

            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), pa.array(content.view(np.int64)),
                 collection(keys[:, :bands].copy()), collection(keys[:, bands:].copy())],
                names=["id", "n_shingles", "content", "first", "second"])


def similar(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Which pairs of sets have an intersection of at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets], np.float64)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = often[column] > 1
    row, column = row[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets))), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, int(column[b - 1]) - start + 1)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it can reach."""
    roots = np.full(len(linked), -1)
    for root in range(len(linked)):
        if roots[root] < 0:
            new = np.zeros(len(linked), bool)
            new[root] = True
            while new.any():
                roots[new] = root
                new = linked[new].any(axis=0) & (roots < 0)
    return roots


def _assign_tasks(members: DataFrame, percent: int) -> DataFrame:
    """Deal family members (id, family, n_shingles) to comparison tasks that meet every likely pair.

    Small families share tasks. A large family is divided by set size, since similar sets have
    similar sizes, and then into blocks; every two blocks of the same or the next size class meet.
    """
    step = float(np.log(100 / percent))
    members = members.withColumn("size_class", F.floor(F.log("n_shingles") / step))
    families = members.groupBy("family").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    families = families.withColumn("load", F.greatest(F.col("docs") / GROUP_DOCUMENTS, F.col("shingles") / GROUP_SHINGLES))
    tasks = int(families.where("load <= 1").agg(F.coalesce(F.sum("load"), F.lit(0))).first()[0]) + 1
    sized = members.join(families.select("family", "load"), "family")
    small = sized.where("load <= 1").select("id", "family", F.pmod(F.xxhash64("family"), F.lit(tasks)).cast("string").alias("task"))

    large = sized.where("load > 1")
    classes = large.groupBy("family", "size_class").agg(
        F.ceil(F.greatest(2 * F.count("*") / GROUP_DOCUMENTS, 2 * F.sum("n_shingles") / GROUP_SHINGLES)).alias("blocks"))
    near = (classes.select("family", "size_class", "blocks", F.explode(F.array(*(F.col("size_class") + i for i in (-1, 0, 1)))).alias("other"))
            .join(classes.select("family", F.col("size_class").alias("other"), F.col("blocks").alias("other_blocks")), ["family", "other"])
            .select("family", "size_class", "blocks", "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)).alias("other_block")))
    own = F.concat_ws(".", F.col("size_class"), F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = F.concat_ws(".", F.col("other"), F.col("other_block"))
    large = large.join(near, ["family", "size_class"]).select(
        "id", "family", F.concat_ws("/", F.col("family"), F.least(own, met), F.greatest(own, met)).alias("task"))
    return small.union(large)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least ``percent`` of their union.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the row's own id). Null, empty and blank
    texts have no shingles and link with nothing, nor do rows with a null id, which are kept. Rows
    that share an id should share their text. Other columns are not read.
    """

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return profile(batches, words, bands, rows)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("family", "ascending"), ("id", "ascending")])
        ids, families = group["id"].to_numpy(), group["family"].to_numpy()
        sets = shingle_sets(group["text"].combine_chunks(), words)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(families)) + 1, [len(ids)]])
        roots = np.concatenate([a + spanning_links(similar(sets[a:b], percent)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        linked = roots != np.arange(len(ids))
        return pa.table({"id": ids[linked], "root": ids[roots[linked]]})

    texts = with_workers(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiles = stage(texts.mapInArrow(profiled, _PROFILE), "profiles")
    # Equal sets are one text to everything that follows.
    filled = profiles.where("n_shingles > 0 and id is not null")
    distinct = stage(filled.groupBy("content", "n_shingles").agg(F.min("id").alias("id"), F.min_by("first", "id").alias("first"),
                                                                 F.min_by("second", "id").alias("second")), "distinct_sets")
    keys = (distinct.select("id", "second", F.explode("first").alias("a")).select("id", "a", F.explode("second").alias("b"))
            .select("id", F.xxhash64("a", "b").alias("key")))
    shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.count("*").alias("members")).where("members > 1")
    meetings = keys.join(shared, "key").where("id > lead").select("id", "lead").distinct()
    families = connected_components(meetings).withColumnRenamed("component", "family")
    tasks = stage(_assign_tasks(families.join(distinct.select("id", "n_shingles"), "id"), percent), "comparisons")
    links = texts.join(tasks, "id").groupBy("task").applyInArrow(compare, "id long, root long")

    components = connected_components(links)
    labelled = (distinct.select("content", "n_shingles", F.col("id").alias("lead"))
                .join(components.withColumnRenamed("id", "lead"), "lead", "left")
                .select("content", "n_shingles", F.coalesce("component", "lead").alias("component")))
    return (profiles.select("id", "content", "n_shingles").join(labelled, ["content", "n_shingles"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group, with all their columns; ids must be unique."""
    dropped = near_duplicates(docs, id_col, text_col, words).where(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
