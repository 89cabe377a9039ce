"""Topics held against articles, and daily vocabulary shifts, compared with plain Python."""

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from tidewatch.operators import evidence
from tidewatch.plans import corpus, topics
from tidewatch.plans.common import articles, table


def terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}_]{2,}", (text or "").lower()))


def pair_score(a, b, n):
    """Normalised pointwise mutual information of two words, given the documents of each."""
    both = len(a & b)
    return -1 if not both else 1 if both == n else math.log(both * n / len(a) / len(b)) / -math.log(both / n)


def topic_rows(spark, tables):
    return {(r.run_id, r.topic_id): r for r in table(spark, tables, "topic_sets").collect()}


def test_coherence_equals_brute_force(spark, small_tables):
    held = [terms(r.text) for r in articles(spark, small_tables, "text").collect()]
    docs = defaultdict(set)
    for i, words in enumerate(held):
        for word in words:
            docs[word].add(i)
    found = {(r.run_id, r.topic_id): (r.n_words, r.coherence) for r in topics.topic_coherence(spark, small_tables).collect()}
    wanted = {}
    for key, r in topic_rows(spark, small_tables).items():
        words = terms(" ".join(w for w in r.keywords or [] if w))
        pairs = [pair_score(docs[a], docs[b], len(held)) for a, b in itertools.combinations(sorted(words), 2)]
        wanted[key] = (len(words), sum(pairs) / len(pairs) if pairs else None)
    assert found.keys() == wanted.keys()
    for key, (n, coherence) in wanted.items():
        assert found[key][0] == n and (found[key][1] is None if coherence is None else found[key][1] == pytest.approx(coherence))


def test_day_articles_equal_brute_force(spark, small_tables):
    by_day = defaultdict(list)
    for r in articles(spark, small_tables, "text", "language", "ts").collect():
        if r.ts and re.fullmatch(r"\d{4}-\d\d-\d\d[T ].*", r.ts):
            by_day[r.ts[:10]].append((r.doc_id, r.language, r.text, terms(r.text)))
    wanted = set()
    for key, r in topic_rows(spark, small_tables).items():
        if r.scope != "day" or not r.period_date:
            continue
        words, texts = terms(" ".join(w for w in r.keywords or [] if w)), {}
        for doc, language, text, held in sorted(by_day[str(r.period_date)], key=lambda d: d[0]):
            if words & held and r.language in (None, language):
                texts.setdefault(text, (-len(words & held), doc))
        wanted |= {(*key, place, doc, -n) for place, (n, doc) in enumerate(sorted(texts.values())[:3], 1)}
    found = topics.day_topic_articles(spark, small_tables).collect()
    assert {tuple(r)[:5] for r in found} == wanted and wanted


def test_coherence_counts_pairs_within_documents(spark):
    documents = [["a", "b", "c"], ["a", "b"], ["a"], ["c", "d"]]
    own = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "d"]), (3, ["b"])], "topic int, words array<string>")
    held = spark.createDataFrame([(d,) for d in documents], "words array<string>")
    found = {r.topic: r.coherence for r in evidence.word_coherence(own, held, 4).collect()}
    assert found == {1: pytest.approx(pair_score({0, 1, 2}, {0, 1}, 4)), 2: -1.0, 3: None}


def test_articles_in_many_blocks_give_the_same_best(spark, monkeypatch):
    """Made-up texts: many hold the same words, some are copies, and one has another language."""
    rows = [(i, f"goal team text{i % 40}" if i % 3 else f"goal text{i}", "hi" if i == 1 else "en", "2024-03-01") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string, date string").withColumn("date", F.to_date("date"))
    own = spark.createDataFrame([(1, 0, "en", ["Goal", "team"]), (1, 1, None, ["team", "goal"]), (1, 2, "en", ["absent"]), (1, 3, "en", None)],
                                "run_id long, topic_id int, language string, keywords array<string>").withColumn("period_date", F.to_date(F.lit("2024-03-01")))
    monkeypatch.setattr(evidence, "ARTICLES_PER_BLOCK", 20)
    found = sorted(tuple(r)[1:5] for r in evidence.topic_articles(own, docs).collect())
    assert found == [(0, 1, 2, 2), (0, 2, 4, 2), (0, 3, 5, 2), (1, 1, 1, 2), (1, 2, 2, 2), (1, 3, 4, 2)]


def test_vocabulary_shift_equals_brute_force(spark, small_tables):
    tokens = {r.doc_id: r for r in corpus.preprocess_lemma(spark, small_tables).collect()}
    days = defaultdict(Counter)
    for r in corpus.scan_documents(spark, small_tables).select("doc_id", "date").collect():
        if r.date and r.doc_id in tokens:
            days[tokens[r.doc_id].language, r.date].update(tokens[r.doc_id].tokens)
    days = {key: {t: n / counts.total() for t, n in counts.items()} for key, counts in sorted(days.items()) if counts}
    wanted = {}
    for (before, b), (now, a) in itertools.pairwise(days.items()):
        if before[0] == now[0]:
            parts = {t: sum(x * math.log2(2 * x / (a.get(t, 0) + b.get(t, 0))) for x in (a.get(t, 0), b.get(t, 0)) if x) / 2 for t in a | b}
            rising = sorted((t for t in parts if a.get(t, 0) > b.get(t, 0)), key=lambda t: (-round(parts[t], 12), t))[:10]
            wanted[now] = (before[1], sum(parts.values()), rising)
    found = {(r.language, r.date): r for r in corpus.daily_vocabulary_shift(spark, small_tables).collect()}
    assert found.keys() == wanted.keys() and found
    for key, (before, divergence, rising) in wanted.items():
        assert found[key].prev_date == before and found[key].divergence == pytest.approx(divergence)
        assert found[key].rising_terms == rising


def test_number_of_topics_follows_from_coherence(spark, small_tables):
    docs, sizes = defaultdict(set), Counter()
    for r in corpus.preprocess_lemma(spark, small_tables).collect():
        sizes[r.language] += bool(r.tokens)
        for token in r.tokens:
            docs[r.language, token].add(r.doc_id)
    means, chosen = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    found = topics.topic_count_choice(spark, small_tables).collect()
    assert sorted((r.language, r.k, r.topic_id) for r in found) == [(code, k, i) for code in sorted(sizes) for k in (3, 4, 5) for i in range(k)]
    for r in found:
        pairs = [pair_score(docs[r.language, a], docs[r.language, b], sizes[r.language]) for a, b in itertools.combinations(r.keywords, 2)]
        assert len(set(r.keywords)) == 5 and r.coherence == pytest.approx(sum(pairs) / len(pairs))
        means[r.language][r.k].append(r.coherence)
        if r.chosen:
            chosen[r.language].add(r.k)
    assert chosen == {code: {max(ks, key=lambda k: (round(sum(ks[k]) / k, 9), -k))} for code, ks in means.items()}
