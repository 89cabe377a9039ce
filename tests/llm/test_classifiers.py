"""Quality and toxicity models on made-up texts: held-out accuracy and odd input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import features, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Good texts are sentences; poor ones are shouted or repeat themselves; some mention a bad word."""
    rng = np.random.default_rng(11)
    texts, labels = [], []
    for i in range(600):
        words = [f"w{rng.integers(3000)}" for _ in range(rng.integers(20, 80))]
        poor, toxic = i % 3 == 0, i % 5 == 0
        if poor:
            words = [w.upper() + "!!" for w in words] if i % 2 else [words[0]] * 30
        if toxic:
            words.insert(int(rng.integers(len(words))), f"Vile{'' if i % 2 else 'ness'},")
        texts.append((i, " ".join(words)))
        labels.append((i, int(not poor), int(toxic)))
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels + [(9999, None, None)], "doc_id long, quality int, toxic int")


USABLE = "doc_id % 4 != 2"


def held_out_accuracy(docs, labels, score, label):
    scored = docs.join(labels, "doc_id").where(f"NOT {USABLE}").select(label, score.alias("score")).toPandas()
    return ((scored.score >= 0.5) == (scored[label] == 1)).mean()


def test_held_out_accuracy(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels, F.expr(USABLE))
    assert held_out_accuracy(docs, labels, quality.quality_score(F.col("text"), model), "quality") > 0.95
    weights = toxicity.fit_toxicity(docs, labels, F.expr(USABLE))
    assert (weights != 0).sum() < 2000
    assert held_out_accuracy(docs, labels, toxicity.toxicity_score(F.col("text"), weights), "toxic") > 0.95


def test_scores_do_not_depend_on_partitions_or_neighbours(labelled):
    docs, labels = labelled
    first = quality.fit_quality(docs, labels, F.expr(USABLE), most=200)
    again = quality.fit_quality(docs.repartition(7), labels.repartition(3), F.expr(USABLE), most=200)
    np.testing.assert_allclose(first.weights, again.weights)
    scores = [{r.doc_id: r.s for r in d.select("doc_id", quality.quality_score(F.col("text"), first).alias("s")).collect()}
              for d in (docs, docs.repartition(9))]
    assert scores[0] == pytest.approx(scores[1])


def test_odd_texts_get_scores(labelled, odd_documents, no_documents):
    docs, labels = labelled
    model, weights = quality.fit_quality(docs, labels, F.expr(USABLE)), toxicity.fit_toxicity(docs, labels, F.expr(USABLE))
    columns = [quality.quality_score(F.col("text"), model).alias("good"), toxicity.toxicity_score(F.col("text"), weights).alias("toxic")]
    scored = odd_documents.select("text", *columns).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.good <= 1 and 0 <= r.toxic <= 1 for r in scored)
    assert len({(r.good, r.toxic) for r in scored if not (r.text or "").strip()}) == 1
    assert no_documents.select(*columns).count() == 0


def test_without_labels_every_score_is_a_half(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.limit(0), F.expr(USABLE))
    assert {r[0] for r in docs.limit(9).select(quality.quality_score(F.col("text"), model)).collect()} == {0.5}
    weights = toxicity.fit_toxicity(docs, labels.limit(0), F.expr(USABLE))
    assert {r[0] for r in docs.limit(9).select(toxicity.toxicity_score(F.col("text"), weights)).collect()} == {0.5}


def test_keys_hold_text_and_feature():
    import pyarrow as pa
    keys = toxicity.toxicity_features(pa.array(["a b c", None, "a"]))
    assert np.bincount(keys >> features.BITS).tolist() == [1 + 3 + 2 + 1 + 3 + 3, 1, 1 + 1 + 1 + 1]
