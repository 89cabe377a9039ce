"""TF-IDF worked case and partition independence of vocabularies."""

import math

from tidewatch.operators import vocabulary as vocab


def test_document_tfidf_worked_case(spark):
    tokens = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, [])], "doc_id long, tokens array<string>")
    top = vocab.top_vocabulary(tokens, 10)
    bow = vocab.bag_of_words(tokens, top)
    weights = {(r.doc_id, r.term_index): r.weight for r in vocab.document_tfidf(bow, 3).collect()}
    index = {r.term: r.term_index for r in top.collect()}
    assert math.isclose(weights[(1, index["a"])], math.log(4 / 3))
    assert math.isclose(weights[(1, index["b"])], math.log(2))
    assert math.isclose(weights[(2, index["a"])], math.log(4 / 3))
    assert not any(doc == 3 for doc, _ in weights)


def test_top_vocabulary_ranks_by_count_then_term(spark):
    tokens = spark.createDataFrame([(1, ["b", "a", "c", "c"]), (2, ["a", "b", "d"])], "doc_id long, tokens array<string>")
    rows = vocab.top_vocabulary(tokens, 3).orderBy("term_index").collect()
    assert [(r.term, r.term_count, r.doc_freq) for r in rows] == [("a", 2, 2), ("b", 2, 2), ("c", 2, 1)]


def test_vocabulary_does_not_depend_on_partitioning(spark):
    rows = [(i, [f"w{(i * j) % 37}" for j in range(1, 12)]) for i in range(400)]
    tokens = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    results = []
    for n in (1, 3, 11):
        top = vocab.top_vocabulary(tokens.repartition(n), 20).orderBy("term_index").collect()
        results.append([(r.term, r.term_index) for r in top])
    assert results[0] == results[1] == results[2]


def test_distinct_term_estimate_within_five_percent(spark):
    rows = [(i % 3, i, [f"t{i}_{j}" for j in range(30)]) for i in range(600)]
    tokens = spark.createDataFrame(rows, "g int, doc_id long, tokens array<string>")
    for r in vocab.distinct_term_estimate(tokens, ["g"]).collect():
        assert r.n_docs == 200
        assert abs(r.approx_terms - 6000) <= 0.05 * 6000


def test_distributed_row_number_equals_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = [(g, f"t{i:04d}", (i * 7919) % 13) for g in ("a", "b", "c") for i in range(700 if g == "a" else 90)]
    df = spark.createDataFrame(rows, "g string, term string, n long")
    order = [F.col("n").desc(), F.col("term").asc()]
    got = vocab.row_number_within(df, ["g"], order, "r", partitions=7)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("g", "term", "r").exceptAll(want.select("g", "term", "r")).count() == 0
    assert got.count() == want.count()
