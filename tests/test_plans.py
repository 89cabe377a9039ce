"""Physical-plan checks: no Python in the tokenizers, filters and projections reach the scan,
and pair scoring never plans a Cartesian product."""

from tidewatch.plans import corpus, scores, topics


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tokenizers_stay_in_the_jvm(spark, small_tables):
    for job in (corpus.preprocess_letters, corpus.preprocess_lemma, corpus.preprocess_spaces):
        text = plan_text(job(spark, small_tables))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_language_filter_reaches_the_scan(spark, small_tables):
    text = plan_text(corpus.filter_language(spark, small_tables))
    assert "PushedFilters: [IsNotNull(language), EqualTo(language,en)]" in text


def test_date_filter_reaches_the_scan(spark, small_tables):
    assert "StringStartsWith(ts,2024-03-15)" in plan_text(corpus.documents_on_date(spark, small_tables))


def test_projection_reaches_the_scan(spark, small_tables):
    text = plan_text(scores.drift_flag_counts(spark, small_tables))
    assert "ReadSchema: struct<topic_id_1:int,drift_detected:boolean>" in text


def test_pair_scoring_has_no_cartesian_product(spark, small_tables):
    for job in (topics.topic_similarity, topics.drift_over_time, topics.cross_language_overlap):
        text = plan_text(job(spark, small_tables))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_stop_words_are_a_hash_lookup(spark, small_tables):
    assert "INSET" in plan_text(corpus.preprocess_letters(spark, small_tables)).upper()


def static_plan(spark, df):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_shuffles_stay_few(spark, small_tables):
    similarity = static_plan(spark, topics.topic_similarity(spark, small_tables))
    assert similarity.count("Exchange hashpartitioning") <= 2
    tfidf = static_plan(spark, corpus.document_tfidf(spark, small_tables))
    assert tfidf.count("Generate explode") <= 2
    assert tfidf.count("Exchange hashpartitioning") <= 4


def test_daily_vocabulary_limits_before_the_shuffle(spark, small_tables):
    assert "WindowGroupLimit" in static_plan(spark, corpus.daily_top_vocabulary(spark, small_tables))
