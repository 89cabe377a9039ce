"""Vocabularies, bags of words and TF-IDF, in long form.

Token arrays are exploded once and counted per (document, term) with map-side partial
aggregation, so a hot term costs one row per partition before the shuffle. Vocabulary ranks
are deterministic (count descending, then term by code point) and never depend on the
partitioning, unlike ``CountVectorizer``'s own top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def term_frequencies(tokens: DataFrame, by: Sequence[str] = (), tokens_col: str = "tokens") -> DataFrame:
    """One row per (group, document, term) with ``tf`` = occurrences of the term in the document."""
    keys = [*by, "doc_id"]
    return (tokens.select(*keys, F.explode(tokens_col).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")))


def statistics_of(tf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (group, term) from term frequencies: total occurrences and documents containing it."""
    return tf.groupBy(*by, "term").agg(F.sum("tf").alias("term_count"), F.count(F.lit(1)).alias("doc_freq"))


def row_statistics(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like ``term_statistics`` where each row is a document of its own: repeats are found within the
    row, so only sums per term are shuffled."""
    marked = F.expr("transform(tokens, (t, i) -> struct(t AS term, i = 0 OR t != tokens[i - 1] AS first))")
    terms = tokens.select(*by, F.array_sort("tokens").alias("tokens")).select(*by, F.explode(marked).alias("found"))
    return (terms.groupBy(*by, F.col("found.term").alias("term"))
            .agg(F.count("*").alias("term_count"), F.count_if("found.first").alias("doc_freq")))


def term_statistics(tokens: DataFrame, by: Sequence[str] = (), tokens_col: str = "tokens") -> DataFrame:
    """Per (group, term): total occurrences and number of documents containing it."""
    return statistics_of(term_frequencies(tokens, by, tokens_col), by)


def _rank_order():
    return [F.col("term_count").desc(), F.col("term").asc()]


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence, name: str,
                      partitions: int | None = None) -> DataFrame:
    """1-based row number of each row within its group under ``order``, computed without
    moving a whole group into one task.

    Rows are range-partitioned on (group, order) and sorted within partitions, so partitions
    hold consecutive slices of the global order. Each row's position inside its partition is
    frozen with ``monotonically_increasing_id`` and the frame is checkpointed to the shared
    checkpoint folder (the range bounds come from sampling and must not change between the
    passes). A small table of (partition, group) spans then gives every slice its offset.
    Group keys must not be NULL.
    """
    from tidewatch.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    ordered = (df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
               .withColumn("_position", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    located = (ordered.withColumn("_slice", F.shiftright("_position", 33))
               .withColumn("_local", F.col("_position").bitwiseAND((1 << 33) - 1)))
    spans = located.groupBy("_slice", *group).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_slice")
                              .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_offset", F.coalesce(before, F.lit(0)))
    rank = F.col("_offset") + (F.col("_local") - F.col("_first")) + 1
    return (located.join(spans.select("_slice", *group, "_first", "_offset"), ["_slice", *group])
            .withColumn(name, rank)
            .drop("_position", "_slice", "_local", "_first", "_offset"))


def build_dictionary(tokens: DataFrame, by: Sequence[str] = ("language",), tokens_col: str = "tokens") -> DataFrame:
    """Every distinct term per group with counts, document frequency and a 0-based ``term_id``
    ranked by count descending, then term. No pruning, and no group is ranked in one task."""
    stats = term_statistics(tokens, by, tokens_col)
    ranked = row_number_within(stats, by, _rank_order(), "rank")
    return ranked.select(*by, "term", (F.col("rank") - 1).cast("int").alias("term_id"), "term_count", "doc_freq")


def top_vocabulary(tokens: DataFrame, size: int = 1000, min_df: int = 1, tokens_col: str = "tokens") -> DataFrame:
    """The ``size`` most frequent terms of the whole corpus with a 0-based ``term_index``."""
    return top_vocabulary_of(term_frequencies(tokens, (), tokens_col), size, min_df)


def top_vocabulary_of(tf: DataFrame, size: int = 1000, min_df: int = 1) -> DataFrame:
    """The top-``size`` vocabulary from term frequencies."""
    return top_terms(statistics_of(tf), size, (), min_df)


def top_terms(stats: DataFrame, size: int = 1000, by: Sequence[str] = (), min_df: int = 1) -> DataFrame:
    """The ``size`` most frequent terms of each group, or of the whole corpus, from term statistics.

    Planned as a distributed top-k (each partition keeps its best ``size`` terms, of each group if
    there are any), so only those rows per partition ever meet in one place.
    """
    stats = stats.where(F.col("doc_freq") >= min_df)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*_rank_order()))
    top = stats if by else stats.orderBy(*_rank_order()).limit(size)
    # Filtering on the plain row number lets Spark apply the limit per partition before
    # the shuffle (a window group limit).
    return (top.select(*by, "term", rank.alias("rank"), "term_count", "doc_freq").where(F.col("rank") <= size)
            .select(*by, "term", (F.col("rank") - 1).cast("int").alias("term_index"), "term_count", "doc_freq"))


def top_vocabulary_by(tokens: DataFrame, by: Sequence[str], size: int = 1000, min_df: int = 1,
                      tokens_col: str = "tokens") -> DataFrame:
    """The ``size`` most frequent terms of each group."""
    return top_vocabulary_by_of(term_frequencies(tokens, by, tokens_col), by, size, min_df)


def top_vocabulary_by_of(tf: DataFrame, by: Sequence[str], size: int = 1000, min_df: int = 1) -> DataFrame:
    """The per-group top-``size`` vocabulary from term frequencies."""
    return top_terms(statistics_of(tf, by), size, by, min_df)


def bag_of_words(tokens: DataFrame, vocabulary: DataFrame, by: Sequence[str] = (),
                 tokens_col: str = "tokens") -> DataFrame:
    """Per (group, document, vocabulary term): ``count`` of occurrences. Terms outside the
    vocabulary are ignored; a document with none has no rows."""
    return bag_of_words_of(term_frequencies(tokens, by, tokens_col), vocabulary, by)


def bag_of_words_of(tf: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bag of words from term frequencies and a vocabulary, whose size decides how Spark joins
    the two."""
    return (tf.join(vocabulary.select(*by, "term", "term_index"), [*by, "term"])
            .select(*by, "doc_id", "term_index", F.col("tf").alias("count")))


def inverse_document_frequency(bow: DataFrame, n_docs: DataFrame | int, by: Sequence[str] = ()) -> DataFrame:
    """``ln((N + 1) / (df + 1))`` per (group, term_index); ``N`` counts every document of the
    group, empty ones included. ``n_docs`` is a number or a DataFrame of (group..., n_docs)."""
    df = bow.groupBy(*by, "term_index").agg(F.count(F.lit(1)).alias("df"))
    if isinstance(n_docs, int):
        df = df.withColumn("n_docs", F.lit(n_docs))
    else:
        df = df.join(n_docs, list(by))
    idf = F.log((F.col("n_docs") + 1) / (F.col("df") + 1))
    return df.select(*by, "term_index", idf.alias("idf"))


def vocabulary_tfidf(tf: DataFrame, vocabulary: DataFrame, n_docs: DataFrame | int,
                     by: Sequence[str] = ()) -> DataFrame:
    """Unnormalized TF-IDF straight from term frequencies: one join with the vocabulary,
    whose ``doc_freq`` (documents containing the term) gives the IDF, so the counts are
    never aggregated a second time."""
    table = vocabulary.select(*by, "term", "term_index", "doc_freq")
    if isinstance(n_docs, int):
        table = table.withColumn("n_docs", F.lit(n_docs))
    else:
        table = table.join(n_docs, list(by))
    table = table.select(*by, "term", "term_index",
                         F.log((F.col("n_docs") + 1) / (F.col("doc_freq") + 1)).alias("idf"))
    return (tf.join(table, [*by, "term"])
            .select(*by, "doc_id", "term", "term_index", (F.col("tf") * F.col("idf")).alias("weight")))


def document_tfidf(bow: DataFrame, n_docs: DataFrame | int, by: Sequence[str] = ()) -> DataFrame:
    """Unnormalized TF-IDF: ``count * ln((N + 1) / (df + 1))`` per (group, document, term)."""
    idf = inverse_document_frequency(bow, n_docs, by)
    return (bow.join(idf, [*by, "term_index"])
            .select(*by, "doc_id", "term_index", (F.col("count") * F.col("idf")).alias("weight")))


def distinct_term_estimate(tokens: DataFrame, by: Sequence[str], rsd: float = 0.01,
                           tokens_col: str = "tokens") -> DataFrame:
    """Per group: exact document count and a HyperLogLog++ estimate of distinct terms.

    With ``rsd = 0.01`` a 5% error is a five-sigma event, and each group's sketch is a few
    kilobytes however many terms it holds, so sizing a dictionary costs one narrow aggregate.
    """
    # One pass: every document yields its terms, or one empty row when it has none, and the
    # first row of each document counts it.
    rows = tokens.select(*by, F.posexplode_outer(tokens_col).alias("pos", "term"))
    first_of_doc = F.col("pos").isNull() | (F.col("pos") == 0)
    return (rows.groupBy(*by)
            .agg(F.sum(F.when(first_of_doc, 1).otherwise(0)).cast("bigint").alias("n_docs"),
                 F.approx_count_distinct("term", rsd).cast("bigint").alias("approx_terms"))
            .select(*by, "n_docs", "approx_terms"))


def vocabulary_shift(tokens: DataFrame, most: int = 10) -> DataFrame:
    """Jensen-Shannon divergence of each (language, date)'s term shares from those of the date before
    that has tokens, and the ``most`` rising terms that contribute most to it."""
    counts = tokens.select("language", "date", F.explode("tokens").alias("term")).groupBy("language", "date", "term").agg(F.count("*").alias("n")).checkpoint()
    in_order = Window.partitionBy("language").orderBy("date")
    days = (counts.groupBy("language", "date").agg(F.sum("n").alias("total"))
            .withColumns({"prev_date": F.lag("date").over(in_order), "next_date": F.lead("date").over(in_order)}))
    shares = counts.join(days, ["language", "date"]).withColumn("share", F.col("n") / F.col("total"))
    none = F.lit(0.0)
    both = (shares.where("prev_date IS NOT NULL").select("language", "date", "term", F.col("share").alias("a"), none.alias("b"))
            .union(shares.where("next_date IS NOT NULL").select("language", "next_date", "term", none, "share"))
            .groupBy("language", "date", "term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    middle = (F.col("a") + F.col("b")) / 2
    part = sum((F.when(F.col(side) > 0, F.col(side) * F.log2(F.col(side) / middle)).otherwise(0.0) for side in "ab"), F.lit(0.0)) / 2
    parts = both.select("language", "date", "term", part.alias("part"), (F.col("a") > F.col("b")).alias("rises"))
    place = F.row_number().over(Window.partitionBy("language", "date").orderBy(F.desc("part"), "term"))
    rising = (parts.where("rises").withColumn("place", place).where(F.col("place") <= most)
              .groupBy("language", "date").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("rising")))
    moved = parts.groupBy("language", "date").agg(F.sum("part").alias("divergence"))
    return (moved.join(rising, ["language", "date"], "left").join(days.select("language", "date", "prev_date"), ["language", "date"])
            .select("language", "date", "prev_date", "divergence", F.coalesce(F.transform("rising", lambda r: r["term"]), F.array().cast("array<string>")).alias("rising_terms")))
