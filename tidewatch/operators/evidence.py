"""Published topics held against the articles: how well their words belong together, and which
articles show them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.drift import TERM_PATTERN, keyword_terms
from tidewatch.session import ship_package
from tidewatch.sources.store import stage

# Articles of one day that are held against its topics at once.
ARTICLES_PER_BLOCK = 50_000


def distinct_terms(text: Column) -> Column:
    """Distinct runs of two or more letters, marks, numbers or underscores of the lowercased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), F.lit(0)))


def hashes(words: str | Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def word_coherence(topics: DataFrame, documents: DataFrame, totals: DataFrame | int, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``coherence``, the mean normalised pointwise mutual information of each topic's word pairs.

    ``topics`` holds keys, ``by`` among them, and ``words``, distinct within a topic; ``documents`` (``by``...,
    words) the distinct words of each document; ``totals`` the number of documents, per group if there are any.
    Only pairs that topics hold are counted, within each document and from the side of the rarer word, and
    added up before they are shuffled: neither documents nor their words move.
    """
    keys, pair = [c for c in topics.columns if c != "words"], [*by, "a", "b"]
    hashed, held = topics.select(*keys, hashes("words").alias("words")), documents.select(*by, hashes("words").alias("words"))
    first, second = hashed.select(*keys, F.posexplode("words").alias("i", "x")), hashed.select(*keys, F.posexplode("words").alias("j", "y"))
    pairs = first.join(second, keys).where("i < j").select(*keys, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    counts = held.select(*by, F.explode("words").alias("word")).groupBy(*by, "word").agg(F.count("*").alias("docs"))
    counted = (pairs.select(*pair).distinct().join(counts.select(*by, F.col("word").alias("a"), F.col("docs").alias("docs_a")), [*by, "a"])
               .join(counts.select(*by, F.col("word").alias("b"), F.col("docs").alias("docs_b")), [*by, "b"]))
    a_is_rarer = F.col("docs_a") <= F.col("docs_b")
    sided = counted.select(*pair, "docs_a", "docs_b", F.when(a_is_rarer, F.col("a")).otherwise(F.col("b")).alias("word"),
                           F.when(a_is_rarer, F.col("b")).otherwise(F.col("a")).alias("other")).checkpoint()
    partners = sided.groupBy(*by, "word").agg(F.collect_list("other").alias("others"))
    together = (held.select(*by, "words", F.explode("words").alias("word")).join(F.broadcast(partners), [*by, "word"])
                .select(*by, "word", F.explode(F.array_intersect("others", "words")).alias("other"))
                .groupBy(*by, "word", "other").agg(F.count("*").alias("both")).join(sided, [*by, "word", "other"]))
    together = together.withColumn("total", F.lit(totals)) if isinstance(totals, int) else together.join(F.broadcast(totals), list(by))
    total, shared = F.col("total"), F.col("both") / F.col("total")
    score = F.when(F.col("both") == total, 1.0).otherwise(F.log(shared * total * total / F.col("docs_a") / F.col("docs_b")) / -F.log(shared))
    scored = pairs.join(together.select(*pair, score.alias("score")), pair, "left")
    means = scored.groupBy(*keys).agg(F.avg(F.coalesce("score", F.lit(-1.0))).alias("coherence"))
    return topics.join(means, keys, "left")


def topic_coherence(topics: DataFrame, articles: DataFrame) -> DataFrame:
    """How often each topic's words occur in the same articles, whatever their language."""
    own = topics.dropDuplicates(["run_id", "topic_id"]).select(
        "run_id", "topic_id", F.array_distinct(keyword_terms(F.col("keywords"))).alias("words"))
    held = stage(articles.select(distinct_terms(F.col("text")).alias("words")), "article_words")
    return word_coherence(own, held, held.count()).select("run_id", "topic_id", F.size("words").alias("n_words"), "coherence")


def topic_articles(topics: DataFrame, articles: DataFrame, most: int = 3) -> DataFrame:
    """The articles of a topic's day that hold most of its words, equal texts once.

    ``topics`` bear a ``period_date`` and may bear a ``language``; ``articles`` a ``date``. A day's articles
    lie in blocks, equal texts in the same one, and a block passes on only its ``most`` best for each topic.
    """
    ship_package(topics.sparkSession)
    wanted = topics.dropDuplicates(["run_id", "topic_id"]).select(
        "run_id", "topic_id", "language", F.col("period_date").alias("date"), hashes(F.array_distinct(keyword_terms(F.col("keywords")))).alias("words"))
    days = (articles.groupBy("date").agg(F.ceil(F.count("*") / ARTICLES_PER_BLOCK).alias("blocks"))
            .join(wanted.select("date").distinct(), "date", "left_semi"))
    held = (articles.join(F.broadcast(days), "date")
            .select("date", F.pmod(F.xxhash64("text"), "blocks").alias("block"), "doc_id", "language", F.xxhash64("text").alias("content"),
                    hashes(distinct_terms(F.col("text"))).alias("words")).where(F.size("words") > 0))
    asked = wanted.join(F.broadcast(days), "date").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def best_of_block(held: pa.Table, asked: pa.Table) -> pa.Table:
        held = held.sort_by("doc_id")
        lists, language, content = held["words"].combine_chunks(), held["language"].to_pandas().to_numpy(), held["content"].to_numpy()
        words, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        holders = np.repeat(np.arange(held.num_rows), lists.value_lengths().to_numpy())[np.argsort(place, kind="stable")]
        ends, candidates, found = np.cumsum(np.bincount(place, minlength=len(words))), {}, []
        for topic, (code, terms) in enumerate(zip(asked["language"].to_pylist(), asked["words"].to_pylist(), strict=True)):
            if code not in candidates:  # of equal texts in the topic's language, or in any, the smallest doc_id
                own = np.flatnonzero(language == code) if code is not None else np.arange(held.num_rows)
                candidates[code] = np.zeros(held.num_rows, bool)
                candidates[code][own[np.unique(content[own], return_index=True)[1]]] = True
            at = np.searchsorted(words, terms)
            known = [i for i, term in zip(at, terms, strict=True) if i < len(words) and words[i] == term]
            if not known:
                continue
            n_words = np.bincount(np.concatenate([holders[ends[i - 1] if i else 0:ends[i]] for i in known]), minlength=held.num_rows) * candidates[code]
            n, left = n_words.max(initial=0), most
            while n and left:
                rows = np.flatnonzero(n_words == n)[:left]
                found += [(topic, row, n) for row in rows]
                n, left = n - 1, left - len(rows)
        topic, row, n = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"run_id": asked["run_id"].take(topic), "topic_id": asked["topic_id"].take(topic), "doc_id": held["doc_id"].take(row), "n_words": n.astype(np.int32)})

    candidates = (held.groupBy("date", "block").cogroup(asked.groupBy("date", "block"))
                  .applyInArrow(best_of_block, "run_id long, topic_id int, doc_id long, n_words int"))
    place = F.row_number().over(Window.partitionBy("run_id", "topic_id").orderBy(F.desc("n_words"), "doc_id"))
    best = candidates.withColumn("place", place).where(F.col("place") <= most)
    return best.join(articles.select("doc_id", "text"), "doc_id").select("run_id", "topic_id", "place", "doc_id", "n_words", "text")
