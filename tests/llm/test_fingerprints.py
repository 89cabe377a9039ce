"""Fingerprints against a plain version of the same tree, and edits against where they were made."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import fingerprints as fp


def tree(text):
    pieces = re.findall(fp.WORDS, text[:fp.HEAD]) + re.findall(fp.CLAUSES, text[fp.HEAD:])
    assert "".join(pieces) == text
    sections, open_ = [], []
    for piece in pieces:
        digest = hashlib.md5(piece.encode()).hexdigest()
        open_.append((digest[:8], len(piece)))
        if digest[0] == "0":
            sections.append(tuple(open_))
            open_ = []
    return sections + ([tuple(open_)] if open_ else [])


def alike(a, b):
    a, b = tree(a), tree(b)
    both = sum(size for section in set(a) & set(b) for _, size in section)
    x, y = ({leaf for section in set(p) - set(q) for leaf in section} for p, q in ((a, b), (b, a)))
    total = 2 * both + sum(s for _, s in x) + sum(s for _, s in y)
    return 1.0 if a == b else 2 * (both + sum(s for _, s in x & y)) / total if total else 0.0


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(6)
    made = ["", " ", "one", "one ", "ONE", "x. x. x.", "a, b\n\nc é 日本語。", "🙂 " * 200]
    for length in (5, 40, 400, 4000):
        words = [f"w{i}" + rng.choice(["", "", "", ",", ".", "\n"]) for i in rng.integers(0, 500, length)]
        made += [" ".join(words), " ".join(words[:length // 2] + ["edit"] + words[length // 2:]), " ".join(words[length // 4:])]
    return made


def test_roots_tell_equal_texts_and_likeness_follows_the_tree(spark, texts):
    pairs = list(itertools.product(texts, repeat=2))
    docs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "doc_id long, a string, b string").repartition(8)
    a, b = fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    rows = docs.select("doc_id", a.alias("a"), b.alias("b")).select("*", fp.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        one, other = pairs[r.doc_id]
        assert (r.a == r.b) == (fp_root(r.a) == fp_root(r.b)) == (one == other)
        assert r.near == pytest.approx(alike(one, other))


def fp_root(fingerprint):
    return fingerprint.split(" ")[0]


def test_null_is_the_empty_text(spark):
    row = spark.range(1).select(fp.fingerprint(F.lit(None)).alias("a"), fp.fingerprint(F.lit("")).alias("b")).first()
    assert row.a == row.b


def test_edits_are_located(spark):
    """Words are replaced in made-up texts; the changed paragraphs hold them all and little else."""
    rng, rows, edits = np.random.default_rng(7), [], {}
    for i, length in enumerate([3, 60, 700, 3000, 20_000]):
        words = [f"w{j}{rng.choice(['', '', '', ','])}" for j in range(length)]
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        changed = sorted(rng.choice(length, min(4, length // 3), replace=False).tolist())
        edits[i] = [(int(starts[c]), int(starts[c]) + len(words[c])) for c in changed]
        rows.append((i, " ".join(words), " ".join(w.replace("w", "edited") if j in changed else w for j, w in enumerate(words))))
    rows += [(10, "the same", "the same"), (11, None, "new"), (12, "old text", None), (None, "a b", "a c")]
    docs = spark.createDataFrame(rows, "doc_id long, old string, new string")
    found = {}
    for r in fp.locate_edits(docs.select("doc_id", fp.fingerprint(F.col("old")).alias("before"), fp.fingerprint(F.col("new")).alias("after"))).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.end))
    assert found.keys() == {*edits, 12} and sorted(found[12]) == [(0, 4), (4, 8)]
    for i, wanted in edits.items():
        assert all(any(a <= start and end <= b for a, b in found[i]) for start, end in wanted)
        # An edit in a text's head also moves the place from which clauses are paragraphs.
        assert sum(b - a for a, b in found[i] if not any(a < end and start < b for start, end in wanted)) <= fp.HEAD
