"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

A set of anchors is compared with all rows by a vertical scan. Rows are held in blocks, column by
column, and each anchor reads a block's dimensions in the order of its own largest components. What
the unread dimensions can still add or take away is bounded by their extremes in the block, so rows
that can no longer be among the wanted ones leave the anchor's bitmap of candidates early. The
scores of those that stay are exact.

Two scans are made: the first finds the anchors' best rows of their own label, the second the best
rows of other labels whose scores lie in a window below each of these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import stage, with_workers

# Rows in a block, and anchors that a task brings to one: the most that it holds of either.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 16_384
STEP = 8  # dimensions read before candidates are weighed again
EXACT = 2.0 ** 53  # up to here doubles hold every integer

_FOUND = "anchor long, positive int, id long, score long"


def narrowed(anchor: np.ndarray, columns: np.ndarray, lows: np.ndarray, highs: np.ndarray, rows: np.ndarray,
             may_stay: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates among ``rows`` that outlive the scan, and their exact scores.

    ``columns`` holds a dimension per row, ``lows`` and ``highs`` their extremes. ``may_stay`` decides
    from the lowest and highest score that each candidate can still reach.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    reach = np.sort([anchor * lows, anchor * highs], axis=0)[:, order]
    left = np.concatenate([np.cumsum(reach[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
    scores = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        if not len(rows):
            break
        read = order[at:at + STEP]
        scores = scores + anchor[read] @ columns[read[:, None], rows]
        least, most = left[:, min(at + STEP, len(order))]
        stay = may_stay(scores + least, scores + most)
        rows, scores = rows[stay], scores[stay]
    return rows, scores


def kth_highest(values: np.ndarray, k: int) -> float:
    return float(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else -np.inf


def best_rows(anchor: np.ndarray, columns: np.ndarray, extremes: tuple[np.ndarray, np.ndarray], rows: np.ndarray, ids: np.ndarray,
              windows: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window (lowest, highest score), the ``most`` best rows in it: its number, ids and scores.

    Higher scores come first, of equal ones the smaller id.
    """

    def may_stay(least: np.ndarray, highest: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for low, high in windows:
            certain = least[(least >= low) & (highest <= high)]
            stay |= (highest >= max(low, kth_highest(certain, most))) & (least <= high)
        return stay

    rows, scores = narrowed(anchor, columns, *extremes, rows, may_stay)
    order = np.lexsort((ids[rows], -scores))
    rows, scores = rows[order], scores[order]
    for number, (low, high) in enumerate(windows):
        first = np.flatnonzero((scores >= low) & (scores <= high))[:most]
        yield number, ids[rows[first]], scores[first]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _scan(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """Each anchor's best rows within its ``lows`` and ``highs``, over all blocks."""

    def scan_block(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))]
        if anchors.num_rows and rows.num_rows:
            columns = np.ascontiguousarray(_matrix(rows["codes"]).T)
            extremes = columns.min(axis=1), columns.max(axis=1)
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            limits = zip(anchors["lows"].to_pylist(), anchors["highs"].to_pylist(), strict=True)
            for id_, label, codes, (lows, highs) in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["codes"]), limits, strict=True):
                fitting = np.flatnonzero((labels == label) & (ids != id_) if same_label else labels != label)
                for number, others, scores in best_rows(codes, columns, extremes, fitting, ids, np.column_stack([lows, highs]), most):
                    found.append((np.full(len(others), id_), np.full(len(others), number, np.int32), others, scores))
        anchor, positive, other, score = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.table({"anchor": anchor, "positive": positive, "id": other, "score": score.astype(np.int64)})

    # Anchors go to every block of rows with as many dimensions; neither side of a task can outgrow its bound.
    sizes = rows.groupBy("dimensions").agg(F.count("*").alias("rows"))
    groups = anchors.groupBy("dimensions").agg(F.count("*").alias("anchors")).join(sizes, "dimensions").select(
        "dimensions", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"), F.ceil(F.col("anchors") / BLOCK_ANCHORS).cast("int").alias("parts"))
    key = F.xxhash64("id", "label")
    placed = (rows.join(groups, "dimensions").withColumn("block", F.pmod(key, F.col("blocks")).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    brought = (anchors.join(groups, "dimensions").withColumn("part", F.pmod(key, F.col("parts")).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    own = ["dimensions", "block", "part"]
    # Anchors are rows, too: new names for their columns tell the two sides apart.
    met = (brought.select(*(F.col(c).alias(c) for c in (*own, "id", "label", "codes", "lows", "highs"))).groupBy(*own)
           .cogroup(placed.select(*own, "id", "label", "codes").groupBy(*own)).applyInArrow(scan_block, _FOUND))
    place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return met.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Find rows of another label that score nearly as high as the anchors' positives.

    Components are rounded down to steps of 1 / ``scale``, and a row's score is the inner product of
    these integers with the anchor's. The rows for which ``anchors`` holds are compared with all rows.
    Of equal scores, the smaller id comes first. An anchor's first rows of its own label are its
    positives; a positive's negatives are the first rows of other labels that reach at least
    ``least_percent`` of its score, but no more than it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores. Anchors
    without positives and positives without negatives give no row. Rows with a null id, label, vector
    or component, or one that isn't finite, take no part; nor do empty vectors and components so large
    that scores would no longer be exact. Vectors are compared with those of their own length. Ids
    should be unique. Other columns are not read.
    """
    id_, codes = F.col(f"`{id_col}`").cast("long"), F.col("codes")
    values = F.transform(F.col(f"`{vector_col}`").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    largest = F.sqrt(F.lit(EXACT) / F.size("codes"))
    usable = F.forall(codes, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= largest)) & (F.size(codes) > 0)
    finite = F.forall(F.col(f"`{vector_col}`").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = with_workers(vectors).where(id_.isNotNull() & F.col(f"`{label_col}`").isNotNull() & finite)
    rows = given.select(id_.alias("id"), F.xxhash64(F.col(f"`{label_col}`")).alias("label"), values.alias("codes"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = stage(rows.where(usable).withColumn("dimensions", F.size("codes")), "vector_codes")

    asking = rows.where("asks").drop("asks")
    anything = {"lows": F.array(F.lit(-np.inf)), "highs": F.array(F.lit(np.inf))}
    found = stage(_scan(asking.withColumns(anything), rows, True, positives), "positives")
    # Scores and percentages are whole numbers, so the lowest score that counts is exact, too.
    lowest = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("double")
    windows = found.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", lowest.alias("low"), F.col("score").cast("double").alias("high")))).alias("windows"))
    limited = asking.join(windows.withColumnRenamed("anchor", "id"), "id").select(
        *asking.columns, F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    met = _scan(limited, rows, False, negatives)
    positive = found.select("anchor", (F.col("place") - 1).alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return met.join(positive, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
