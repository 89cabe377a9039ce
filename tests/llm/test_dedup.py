"""Exact and near duplicates of texts and vectors against brute force."""

import itertools
import re
from collections import defaultdict

import numpy as np
import pytest

from tidewatch.llm import exact_dedup, graph, minhash_dedup, vector_dedup


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(i, 1) for i in range(2, 60)] + [(7, 7), (None, 3), (500, 400), (400, 500)]
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [link for link in links if None not in link and link[0] != link[1]]
    assert {r.id: r.component for r in found} == components({n for link in real for n in link}, real)
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_largest_id_of_equal_texts_stays(odd_documents, no_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[ascii_lower(r.text)].append(r.doc_id)
    wanted = sorted(((r.doc_id, max((i for i in groups[ascii_lower(r.text)] if i is not None), default=None), len(groups[ascii_lower(r.text)]))
                     for r in rows), key=str)
    for share in (0.001, 0.5):  # all groups are frequent, or only the shuffled way is left
        found = exact_dedup.duplicate_groups(odd_documents, frequent_share=share).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == wanted
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_dedup.duplicate_groups(no_documents).count() == 0


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def near_by_brute_force(texts, words):
    sets = {i: shingles(t, words) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return sets, components(texts, links)


@pytest.mark.parametrize("large", [False, True])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, large):
    """Families of edited copies, some just below the threshold; also in blocks, as large families are."""
    if large:
        monkeypatch.setattr(minhash_dedup, "GROUP_DOCUMENTS", 10)
    rng = np.random.default_rng(8)
    texts = {}
    for family in range(6):
        base = [f"w{family}x{i}" for i in range(rng.integers(30, 120))]
        for _ in range(25):
            words = list(base)
            for at in rng.integers(0, len(words), rng.integers(0, 6)):
                words[at] = f"edit{rng.integers(1000)}"
            texts[len(texts)] = " ".join(words)
    texts |= {1000: None, 1001: " ", 1002: "a b", 1003: "A  b", 1004: "a b c"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets, wanted = near_by_brute_force(texts, 5)
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == wanted


def test_lone_pairs_at_the_threshold_are_found(spark):
    """Each pair shares 40 of its 50 shingles and has no other copy through which it could be linked."""
    texts = [" ".join([*(f"w{pair}x{i}" for i in range(44)), *(f"{copy}{pair}x{i}" for i in range(5))]) for pair in range(2000) for copy in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(4000)}


def test_odd_documents_are_grouped_or_left_alone(odd_documents, no_documents):
    found = minhash_dedup.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    groups = {r.doc_id: r.component_id for r in found}
    assert groups == {i: i for i in groups} | {2: 1, 8: 7}
    assert all(r.kept for r in found if r.doc_id is None)
    assert minhash_dedup.near_duplicates(no_documents).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART_VECTORS", 40)  # crowded cells are dealt to several tasks
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.08, size=16)).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[3][1], 1) for i in range(60)] + [(470, [v * 1e-200 for v in rows[5][1]], 1)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [float("inf")] * 16, 1), (504, rows[3][1], None), (505, [None] * 16, 0),
            (506, [1.0] * 7, 1), (507, [1.0] * 7, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array([np.array(r[1]) / np.abs(r[1]).max() for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in rows]
    assert 1000 < linked.sum() < 100_000
    wanted = components(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked)]) | {r[0]: r[0] for r in odd}
    found = {r.vec_id: r for r in vector_dedup.near_vectors(vectors, recall=1).collect()}
    assert {i: r.component_id for i, r in found.items()} == wanted
    assert [found[i].n_links for i in ids] == linked.sum(1).tolist()
    quick = vector_dedup.near_vectors(vectors).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * linked.sum() <= quick <= linked.sum()
    assert vector_dedup.near_vectors(vectors.where("vec_id = 500")).first().component_id == 500
    assert vector_dedup.near_vectors(vectors.limit(0)).count() == 0
