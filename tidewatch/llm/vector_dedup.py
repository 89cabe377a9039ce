"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own; the product of the two forms
a grid of cells that is far finer than either codebook. A vector is stored in one cell and looks
for neighbours in the nearest ones: cells are visited in order of a lower bound of the distance to
anything in them, up to the bound that finds the wanted share of neighbours. That bound is measured
on vectors moved as far as the similarity allows. Pairs met in a cell are checked exactly, and none
are written: a cell returns each vector's number of links and one link into its part of the
component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.graph import connected_components
from tidewatch.llm.storage import stage, with_workers

SIMILARITY = 0.98
# The share of neighbours just similar enough that a search reaches; nearer ones are missed less.
RECALL = 0.999
# Vectors that the codebooks are fitted on, at most; all vectors are indexed.
SAMPLE = 20_000
# Vectors per cell to aim for, and the most entries of one half's codebook.
CELL_VECTORS, MOST_CODES = 200, 256
# Stored vectors of a cell that one task compares at a time.
PART_VECTORS = 2_000
# Distance allowed for rounding when cells are ruled out.
SLACK = 1e-6


def unit(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of length one."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, codes: int, passes: int = 12) -> np.ndarray:
    """K-means centres of ``points``; fewer where there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(3).permutation(len(distinct))[:codes]]
    for _ in range(passes):
        nearest = np.argmin(_distances(points, centres), axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every centre."""
    return np.maximum(np.square(points).sum(1)[:, None] + np.square(centres).sum(1)[None] - 2 * points @ centres.T, 0)


def _nearest_and_bounds(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own code, and a lower bound of its squared distance to every code's region.

    To reach another region a point has to cross the plane midway between the two centres.
    """
    distances = _distances(points, centres)
    own = np.argmin(distances, axis=1)
    apart = np.sqrt(_distances(centres, centres))[own]
    across = (distances - distances[np.arange(len(points)), own][:, None]) / np.maximum(2 * apart, 1e-12)
    return own, np.square(np.maximum(across - SLACK, 0))


def visited_cells(vectors: np.ndarray, first: np.ndarray, second: np.ndarray, reach: float) -> tuple[np.ndarray, ...]:
    """The home cell of each unit vector, and (vector, cell) for each cell within ``reach`` (squared)."""
    half = vectors.shape[1] // 2
    own_a, bounds_a = _nearest_and_bounds(vectors[:, :half], first)
    own_b, bounds_b = _nearest_and_bounds(vectors[:, half:], second)
    # Only codes near enough in their own half can be part of a cell near enough in both.
    row_a, code_a = np.nonzero(bounds_a <= reach)
    row_b, code_b = np.nonzero(bounds_b <= reach)
    starts = np.searchsorted(row_b, np.arange(len(vectors) + 1))
    partners = np.diff(starts)[row_a]
    a = np.repeat(np.arange(len(row_a)), partners)
    b = np.arange(len(a)) - np.repeat(np.cumsum(partners) - partners, partners) + starts[row_a[a]]
    bound = bounds_a[row_a[a], code_a[a]] + bounds_b[row_b[b], code_b[b]]
    order = np.lexsort((bound, row_a[a]))
    order = order[bound[order] <= reach]
    return own_a * len(second) + own_b, row_a[a][order], (code_a[a] * len(second) + code_b[b])[order]


def search_reach(sample: np.ndarray, first: np.ndarray, second: np.ndarray, least: float, recall: float) -> float:
    """The bound within which a share ``recall`` of neighbours of cosine ``least`` lie; for 1, all."""
    if recall >= 1:
        return 2 - 2 * least + SLACK
    aside = np.random.default_rng(9).normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    moved = least * sample + np.sqrt(1 - least ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    half, everyone, needed = sample.shape[1] // 2, np.arange(len(sample)), 0
    for codes, part in ((first, slice(0, half)), (second, slice(half, None))):
        own, _ = _nearest_and_bounds(moved[:, part], codes)
        needed = needed + _nearest_and_bounds(sample[:, part], codes)[1][everyone, own]
    return float(np.quantile(needed, recall)) + SLACK


def cell_links(seekers: np.ndarray, stored: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two sets of unit vectors: the matrix, and for each vector the root of its part."""
    linked = seekers @ stored.T >= least
    roots_a, roots_b = np.arange(len(seekers)), np.full(len(stored), len(seekers))
    while True:
        lower_b = np.minimum(roots_b, np.where(linked, roots_a[:, None], len(seekers)).min(axis=0))
        lower_a = np.minimum(roots_a, np.where(linked, lower_b[None], len(seekers)).min(axis=1))
        if (lower_a == roots_a).all() and (lower_b == roots_b).all():
            return linked, roots_a, roots_b
        roots_a, roots_b = lower_a, lower_b


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is its own). Vectors
    without label or id, and those that are null, empty, zero, not finite or of another length than
    most, link with nothing. Other columns are not read.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    rows = with_workers(vectors).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").alias("label"),
                                        F.col(f"`{vector_col}`").cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    # Equal vectors are one to the index and count by their number.
    distinct = stage(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("count"))
    usual = lengths.orderBy(F.desc("count"), "length").first()
    if not usual:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    count, has_usual_length = usual["count"], F.size("vector") == usual["length"]
    distinct, usable = distinct.where(has_usual_length), usable & has_usual_length
    chosen = distinct.orderBy(F.xxhash64("id", "label")).limit(SAMPLE).select("vector").toArrow()
    sample = unit(chosen["vector"].combine_chunks())
    half, codes = sample.shape[1] // 2, int(np.clip(np.sqrt(count / CELL_VECTORS), 2, MOST_CODES))
    first, second = fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes)
    reach = search_reach(sample, first, second, least, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PART_VECTORS):
                part = batch.slice(at, PART_VECTORS)
                home, row, cell = visited_cells(unit(part.column("vector")), first, second, reach)
                everyone = np.arange(part.num_rows)
                taken = part.select(["label", "id", "vector", "copies"]).take(pa.array(np.concatenate([everyone, row])))
                stored = np.concatenate([np.ones(len(everyone), bool), np.zeros(len(row), bool)])
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.concatenate([home, cell])), pa.array(stored)],
                                                 names=["label", "id", "vector", "copies", "cell", "stored"])

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        is_stored = cell["stored"].to_numpy()
        ids, copies, points = cell["id"].to_numpy(), cell["copies"].to_numpy(), unit(cell["vector"].combine_chunks())
        stored, found = np.flatnonzero(is_stored), []
        seekers = np.flatnonzero(~is_stored)
        for at in range(0, len(seekers), PART_VECTORS):
            part = seekers[at:at + PART_VECTORS]
            linked, roots, stored_roots = cell_links(points[part], points[stored], least)
            linked &= ids[part][:, None] != ids[stored][None]
            links = linked @ copies[stored]
            met = stored_roots < len(part)
            found += [(ids[part], ids[part][roots], links), (ids[stored][met], ids[part][stored_roots[met]], np.zeros(int(met.sum()), np.int64))]
        id_, root, links = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
        kept = (links > 0) | (id_ != root)
        return pa.table({"id": id_[kept], "root": root[kept], "links": links[kept].astype(np.int64)})

    placed = stage(distinct.mapInArrow(place, distinct.select("label", "id", "vector", "copies").schema.add("cell", "long").add("stored", "boolean")), "cells")
    # A crowded cell is dealt to several tasks; whoever looks there visits them all.
    crowds = placed.where("stored").groupBy("label", "cell").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    part = F.when(F.col("stored"), F.array(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = placed.join(crowds, ["label", "cell"]).withColumn("part", F.explode(part))
    # Dealt anew, for the join left all parts of a cell in one place.
    links = stage(dealt.repartition("label", "cell", "part").groupBy("label", "cell", "part").applyInArrow(compare, "id long, root long, links long"), "vector_links")

    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("id", "root"))
    known = (distinct.join(totals, "id", "left").join(components, "id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    marked = rows.withColumn("usable", usable)
    matched = marked.where("usable").join(known, ["label", "vector"]).select("id", "n_links", F.col("component").alias("component_id"))
    alone = marked.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return matched.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_col)
