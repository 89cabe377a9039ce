"""Topic drift: keyword TF-IDF vectors, pairwise cosine, drift flags and matching over time.

Topic tables are partitioned once by their group key (a model run, or a language-day
comparison). Every later aggregate, window and pair join asks for a clustering on a superset
of that key, so Spark reuses the one shuffle. Pairs are formed inside a group only, whose
size is the model's topic count k; cosine is computed on the pair row from two small
keyword-weight maps instead of an all-pairs term join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{M}\p{N}_]{2,}"


def distinct_topics(topic_sets: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per (run_id, topic_id). Republished rows are identical copies, so any one is kept.
    The result is hash-partitioned by ``by`` for the steps that follow."""
    return topic_sets.repartition(*by).dropDuplicates(["run_id", "topic_id"])


def keyword_terms(keywords: Column) -> Column:
    """Terms of a topic: keywords joined by spaces, lowercased, maximal runs of letters, marks,
    digits and underscores of two or more characters."""
    joined = F.lower(F.array_join(keywords, " "))
    return F.coalesce(F.regexp_extract_all(joined, F.lit(TERM_PATTERN), F.lit(0)), F.array())


def _weighted_terms(topics: DataFrame, group: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Rows (group, key, term, weight); an empty topic keeps one row with a NULL term."""
    g = list(group)
    per_topic = topics.select(*g, *key, keyword_terms(F.col("keywords")).alias("terms"),
                              F.count(F.lit(1)).over(Window.partitionBy(*g)).alias("n_topics"))
    tf = (per_topic.select(*g, *key, "n_topics", F.explode_outer("terms").alias("term"))
          .groupBy(*g, *key, "n_topics", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = F.count(F.lit(1)).over(Window.partitionBy(*g, "term"))
    raw = tf.withColumn("w", F.when(F.col("term").isNotNull(),
                                    F.col("tf") * (F.log((F.col("n_topics") + 1) / (df + 1)) + 1)))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*g, *key)))
    return raw.select(*g, *key, "term", (F.col("w") / norm).alias("weight"))


def topic_tfidf(topics: DataFrame, group: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Unit-length TF-IDF vector of each topic's keywords, one row per (group, key, term).

    Within a group of N topics (empty ones included): tf = occurrences in the topic,
    df = topics containing the term, weight = tf * (ln((N + 1) / (df + 1)) + 1), then each
    vector is scaled to length one.
    """
    return _weighted_terms(topics, group, key).where(F.col("term").isNotNull())


def topic_vectors(topics: DataFrame, group: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Each topic (empty ones too) with its unit TF-IDF vector as a ``map<term, weight>``."""
    entry = F.when(F.col("term").isNotNull(), F.struct("term", "weight"))
    return (_weighted_terms(topics, group, key)
            .groupBy(*group, *key)
            .agg(F.map_from_entries(F.collect_list(entry)).alias("vec")))


def cosine(vec_a: Column, vec_b: Column) -> Column:
    """Dot product of two unit vectors stored as maps; 0 when they share no term."""
    return F.aggregate(F.map_entries(vec_a), F.lit(0.0),
                       lambda acc, e: acc + e["value"] * F.coalesce(F.try_element_at(vec_b, e["key"]), F.lit(0.0)))


def topic_pairs(topics: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Every unordered pair of topics within a group (topic_id_1 < topic_id_2)."""
    a = topics.select(*group, F.col("topic_id").alias("topic_id_1"))
    b = topics.select(*group, F.col("topic_id").alias("topic_id_2"))
    return a.join(b, list(group)).where(F.col("topic_id_1") < F.col("topic_id_2"))


def topic_similarity(topics: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Cosine similarity of keyword TF-IDF vectors for every topic pair of each group,
    including pairs that share no word (similarity 0)."""
    vecs = topic_vectors(topics, group, ["topic_id"])
    a = vecs.select(*group, F.col("topic_id").alias("topic_id_1"), F.col("vec").alias("v1"))
    b = vecs.select(*group, F.col("topic_id").alias("topic_id_2"), F.col("vec").alias("v2"))
    return (a.join(b, list(group)).where(F.col("topic_id_1") < F.col("topic_id_2"))
            .select(*group, "topic_id_1", "topic_id_2", cosine(F.col("v1"), F.col("v2")).alias("similarity")))


def detect_drift(similarity: DataFrame, threshold: float = 0.7, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Flag pairs whose unrounded similarity is strictly below ``threshold``; store the score
    rounded half up to four places."""
    return similarity.select(*group, "topic_id_1", "topic_id_2",
                             F.round("similarity", 4).alias("similarity_score"),
                             (F.col("similarity") < threshold).alias("drift_detected"))


def latest_day_sets(topics: DataFrame) -> DataFrame:
    """The day-scope run to use per (language, period_date): the latest fitted, ties to the
    larger run id; with the previous and next modelled dates of the same language. NULL
    language is a group of its own."""
    runs = (topics.where(F.col("scope") == "day")
            .select("run_id", "language", "period_date", "fitted_at").distinct())
    pick = F.row_number().over(Window.partitionBy("language", "period_date")
                               .orderBy(F.col("fitted_at").desc(), F.col("run_id").desc()))
    chosen = runs.withColumn("rn", pick).where("rn = 1").drop("rn")
    by_date = Window.partitionBy("language").orderBy("period_date")
    return (chosen.withColumn("prev_date", F.lag("period_date").over(by_date))
            .withColumn("next_date", F.lead("period_date").over(by_date)))


def match_previous_day(topics: DataFrame) -> DataFrame:
    """Match each topic of a day's set to the most similar topic of the previous modelled day
    of the same language (ties to the smaller topic id).

    TF-IDF is fitted on the union of the two sets, so every comparison group is one
    (language, day) pair of sets with at most 2k topics. Each chosen set joins two groups at
    most: its own day's (as the later set) and the next modelled day's (as the earlier set).
    NULL language is its own group.
    """
    days = latest_day_sets(topics)
    memberships = F.filter(F.array(
        F.when(F.col("prev_date").isNotNull(),
               F.struct(F.col("period_date").alias("g_date"), F.lit(1).alias("side"), F.col("prev_date").alias("prev_date"))),
        F.when(F.col("next_date").isNotNull(),
               F.struct(F.col("next_date").alias("g_date"), F.lit(0).alias("side"), F.col("period_date").alias("prev_date"))),
    ), lambda m: m.isNotNull())
    member_runs = days.select("run_id", F.col("language").alias("g_language"), F.explode(memberships).alias("m")) \
        .select("run_id", "g_language", "m.g_date", "m.side", "m.prev_date")
    group = ["g_language", "g_date"]
    members = (topics.select("run_id", "topic_id", "keywords").join(member_runs, "run_id")
               .repartition(*group))
    vecs = topic_vectors(members, group, ["side", "topic_id", "prev_date"])
    cur = vecs.where("side = 1").select(*group, "topic_id", "prev_date", F.col("vec").alias("v1"))
    prv = vecs.where("side = 0").select(*[F.col(g).alias(f"p_{g}") for g in group],
                                        F.col("topic_id").alias("prev_topic"), F.col("vec").alias("v2"))
    scored = (cur.join(prv, F.col("g_language").eqNullSafe(F.col("p_g_language"))
                       & (F.col("g_date") == F.col("p_g_date")))
              .select(*group, "topic_id", "prev_date", "prev_topic",
                      cosine(F.col("v1"), F.col("v2")).alias("similarity")))
    best = (scored.groupBy(*group, "topic_id", "prev_date")
            .agg(F.min(F.struct((-F.col("similarity")).alias("neg"), F.col("prev_topic").alias("t"))).alias("b")))
    return best.select(F.col("g_language").alias("language"), F.col("g_date").alias("period_date"), "topic_id",
                       "prev_date", F.col("b.t").alias("matched_topic_id"), (-F.col("b.neg")).alias("similarity"))


def drift_over_time(topics: DataFrame) -> DataFrame:
    matches = match_previous_day(topics)
    return matches.withColumn("drift", 1 - F.col("similarity"))


def topic_lifecycle(topics: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``persistent`` when a topic's best match in the previous day reaches ``threshold``,
    otherwise ``emerging``."""
    matches = match_previous_day(topics)
    status = F.when(F.col("similarity") >= threshold, "persistent").otherwise("emerging")
    return matches.select("language", "period_date", "topic_id", status.alias("status"))


def drift_between_versions(versions: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Match each topic of a published version to the most similar topic of the version before.

    Versions follow each other by their latest ``published_at``, then ``version_id``. TF-IDF spans
    the two versions compared; similarities within 1e-9 are ties, which the smaller id wins.
    """
    # One row per refit, so that all of them fit one task.
    order = versions.groupBy("version_id").agg(F.max("published_at").alias("published_at"))
    in_order = Window.orderBy("published_at", "version_id")
    neighbours = order.select("version_id", F.lag("version_id").over(in_order).alias("before"), F.lead("version_id").over(in_order).alias("after"))
    # A version takes part in two comparisons: its own, and that of the version after it.
    parts = F.array(F.struct(F.col("version_id").alias("later"), F.lit(1).alias("side")), F.struct(F.col("after").alias("later"), F.lit(0).alias("side")))
    topics = versions.dropDuplicates(["version_id", "topic_id"]).join(neighbours, "version_id")
    members = (topics.select("topic_id", "keywords", F.explode(parts).alias("part")).select("part.later", "part.side", "topic_id", "keywords")
               .where(F.col("later").isNotNull()).repartition("later"))
    vectors = topic_vectors(members, ["later"], ["side", "topic_id"])
    current = vectors.where("side = 1").select("later", "topic_id", F.col("vec").alias("v1"))
    previous = vectors.where("side = 0").select("later", F.col("topic_id").alias("candidate"), F.col("vec").alias("v2"))
    scored = current.join(previous, "later").select("later", "topic_id", "candidate", cosine(F.col("v1"), F.col("v2")).alias("similarity"))
    best = F.max("similarity").over(Window.partitionBy("later", "topic_id"))
    matched = (scored.withColumn("best", best).where(F.col("similarity") >= F.col("best") - 1e-9)
               .groupBy("later", "topic_id").agg(F.min("candidate").alias("matched_topic_id"), F.max("best").alias("similarity")))
    return (matched.join(neighbours.select(F.col("version_id").alias("later"), F.col("before").alias("prev_version_id")), "later")
            .select(F.col("later").alias("version_id"), "topic_id", "prev_version_id", "matched_topic_id",
                    F.round("similarity", 4).alias("similarity_score"), (F.col("similarity") < threshold).alias("drift_detected")))


def cross_language_overlap(topics: DataFrame, min_overlap: float = 0.2, window_days: int = 7) -> DataFrame:
    """Best keyword Jaccard of each per-language topic against topics of other languages'
    models fitted within ``window_days``; ``global`` when it reaches ``min_overlap``.

    Only topics sharing a word can have a non-zero Jaccard, so candidates come from an
    equi-join on (word, week bucket) -- a band join -- rather than from all topic pairs. A keyword
    that every model has meets each distinct keyword set of the other languages once a week,
    however many topics bear that set; adaptive execution may split its rows.
    """
    lang = topics.where(F.col("scope") == "language")
    words = F.array_distinct(F.filter(F.transform("keywords", lambda k: F.lower(k)), lambda k: k.isNotNull()))
    span = window_days * 86400
    base = lang.select("run_id", "topic_id", "language", "fitted_at", F.sort_array(F.coalesce(words, F.array())).alias("words"),
                       F.floor(F.unix_seconds("fitted_at") / span).alias("bucket"))
    # Times within a bucket are always close enough; from the next or the last one, the nearest counts.
    sets = (base.where(F.col("language").isNotNull()).groupBy("language", "words", "bucket")
            .agg(F.min("fitted_at").alias("first_at"), F.max("fitted_at").alias("last_at")))
    a = base.select(F.col("run_id").alias("a_run_id"), F.col("topic_id").alias("a_topic_id"), F.col("language").alias("a_language"),
                    "fitted_at", F.size("words").alias("a_n_words"), F.explode("words").alias("word"), F.col("bucket").alias("near"))
    b = (sets.select("language", "bucket", "first_at", "last_at", F.xxhash64("language", "words", "bucket").alias("b_set"),
                     F.size("words").alias("b_n_words"), F.explode("words").alias("word"))
         .withColumn("near", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1))))
    limit = span * 1_000_000
    close = (F.when(F.col("bucket") < F.col("near"), F.unix_micros("fitted_at") - F.unix_micros("last_at") <= limit)
             .when(F.col("bucket") > F.col("near"), F.unix_micros("first_at") - F.unix_micros("fitted_at") <= limit).otherwise(True))
    shared = (a.join(b, ["word", "near"]).where((F.col("a_language") != F.col("language")) & close)
              .groupBy("a_run_id", "a_topic_id", "b_set", "a_n_words", "b_n_words").agg(F.count(F.lit(1)).alias("inter")))
    jaccard = F.col("inter") / (F.col("a_n_words") + F.col("b_n_words") - F.col("inter"))
    best = (shared.groupBy(F.col("a_run_id").alias("run_id"), F.col("a_topic_id").alias("topic_id"))
            .agg(F.max(jaccard).alias("best_overlap")))
    out = base.select("run_id", "topic_id", "language").join(best, ["run_id", "topic_id"], "left")
    best_overlap = F.coalesce(F.col("best_overlap"), F.lit(0.0)).cast("double")
    return out.select("run_id", "topic_id", "language", best_overlap.alias("best_overlap"),
                      F.when(best_overlap >= min_overlap, "global").otherwise("localized").alias("status"))


def canonical_pairs(scores: DataFrame) -> DataFrame:
    """Scores with the pair written smaller id first, so reversed rows join their pair."""
    return (scores.withColumn("pair_lo", F.least("topic_id_1", "topic_id_2"))
            .withColumn("pair_hi", F.greatest("topic_id_1", "topic_id_2")))


def anomaly_baseline(scores: DataFrame, cutoff) -> DataFrame:
    """Per canonical pair: mean and sample standard deviation of scores before ``cutoff``.
    Partial aggregation keeps a hot pair to one row per partition before the shuffle."""
    usable = canonical_pairs(scores).where(F.col("similarity_score").isNotNull() & F.col("scored_at").isNotNull())
    return (usable.where(F.col("scored_at") < F.lit(cutoff))
            .groupBy("pair_lo", "pair_hi")
            .agg(F.avg("similarity_score").alias("baseline_mean"),
                 F.stddev_samp("similarity_score").alias("baseline_std")))


def score_anomalies(new_scores: DataFrame, baseline: DataFrame, cutoff, threshold: float = 0.7) -> DataFrame:
    """Scores at or after ``cutoff`` below ``threshold`` with their distance from the pair's
    baseline in standard deviations (NULL without a usable baseline)."""
    fresh = (canonical_pairs(new_scores)
             .where(F.col("similarity_score").isNotNull() & F.col("scored_at").isNotNull())
             .where((F.col("scored_at") >= F.lit(cutoff)) & (F.col("similarity_score") < threshold)))
    joined = fresh.join(baseline, ["pair_lo", "pair_hi"], "left")
    std = F.col("baseline_std")
    deviation = F.when(std.isNotNull() & (std != 0), (F.col("similarity_score") - F.col("baseline_mean")) / std)
    return joined.select("score_id", "topic_id_1", "topic_id_2", "similarity_score",
                         "baseline_mean", "baseline_std", deviation.alias("deviation"))


def drift_anomalies(scores: DataFrame, cutoff, threshold: float = 0.7) -> DataFrame:
    return score_anomalies(scores, anomaly_baseline(scores, cutoff), cutoff, threshold)
