"""Topics followed through refits, compared with a plain loop."""

import random

import pytest

from tidewatch.operators.threads import follow_links, topic_threads


def test_long_branching_chains_equal_a_plain_loop(spark):
    """Made-up links: 100 versions of 5 nodes, of which one in 40 starts a chain."""
    draw = random.Random(3)
    before = {5 * v + i: None if not v or draw.random() < 0.025 else 5 * (v - 1) + draw.randrange(5) for v in range(100) for i in range(5)}
    wanted = {}
    for node, last in before.items():
        wanted[node] = (node, 0) if last is None else (wanted[last][0], wanted[last][1] + 1)
    found = {r.node: (r.origin, r.distance) for r in follow_links(spark.createDataFrame(list(before.items()), "node long, before long")).collect()}
    assert found == wanted and max(age for _, age in wanted.values()) > 60


@pytest.mark.parametrize("n", [1, 100])
def test_a_story_keeps_its_thread_under_changing_ids(spark, n):
    """A made-up story of ``n`` versions, published in an order unlike that of their ids."""
    rows = [(1000 - v, f"2024-03-01 {v // 60:02}:{v % 60:02}:00", (v * 7) % 5, ["Bank", "rate", "loan"]) for v in range(n)]
    rows += [(1000 - v, f"2024-03-01 {v // 60:02}:{v % 60:02}:00", 9, [f"word{v}"]) for v in range(n)]
    rows.append((1, "2024-03-02 00:00:00", 0, None))
    versions = spark.createDataFrame(rows, "version_id long, published_at string, topic_id int, keywords array<string>")
    found = {(r.version_id, r.topic_id): tuple(r)[2:] for r in topic_threads(versions.union(versions)).collect()}
    story = {(1000 - v, (v * 7) % 5): (1000, 0, v) for v in range(n)}
    assert found == story | {(1000 - v, 9): (1000 - v, 9, 0) for v in range(n)} | {(1, 0): (1, 0, 0)}


def test_no_versions_have_no_threads(spark):
    versions = spark.createDataFrame([], "version_id long, published_at string, topic_id int, keywords array<string>")
    assert topic_threads(versions).count() == 0
