"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import hard_negatives as hn


def by_brute_force(rows, is_anchor, percent=80, most=5):
    rows = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
            if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)]
    found = set()
    for anchor, label, codes in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(codes, other)), i, own) for i, own, other in rows if i != anchor and len(other) == len(codes))
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:most]:
            window = [s for s in scored if s[2] != label and -percent * positive <= -100 * s[0] <= -100 * positive][:most]
            found |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("block", [60, 16_384])
def test_equal_to_brute_force(spark, monkeypatch, block):
    """Made-up clusters whose labels are partly wrong, with ties, odd vectors and another length."""
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block // 3)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.7, size=24)).tolist(), int((i % 6 + (i % 5 == 0)) % 6)) for i in range(500)]
    rows += [(500 + i, rows[i][1], rows[i][2]) for i in range(80)]  # equal scores
    rows += [(600, None, 1), (610, [float("nan")] * 24, 1), (620, [float("inf")] * 24, 1), (630, rows[3][1], None), (640, [None] * 24, 0), (650, [], 1),
             (None, rows[4][1], 1), (660, [0.0] * 24, 2), (670, [0.5, 0.5], 1), (680, [0.5, 0.25], 1), (690, [0.5, 0.3], 2), (700, [0.5, 0.4], 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("codes", F.lit("another column"))
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    wanted = by_brute_force(rows, lambda i: i % 10 == 0)
    assert len(wanted) > 300 and {tuple(r) for r in found.collect()} == wanted
    assert found.count() == len(wanted)


def test_nothing_to_compare(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label string")
    assert hn.hard_negatives(vectors, F.col("vec_id") == 0).count() == 0
    assert hn.hard_negatives(vectors, F.col("vec_id") == 5).count() == 0
    assert hn.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_candidates_leave_before_all_dimensions_are_read():
    rng = np.random.default_rng(1)
    columns = np.concatenate([rng.integers(-100, 100, (8, 5000)), rng.integers(-3, 3, (24, 5000))]).astype(float)
    anchor, left = np.concatenate([np.full(8, 90.0), np.ones(24)]), []

    def may_stay(least, most):
        left.append(len(least))
        return most >= hn.kth_highest(least, 5)

    rows, scores = hn.narrowed(anchor, columns, columns.min(axis=1), columns.max(axis=1), np.arange(5000), may_stay)
    assert left[0] == 5000 and left[1] < 100
    exact = anchor @ columns
    assert (scores == exact[rows]).all() and set(np.argsort(-exact)[:5]) <= set(rows.tolist())
