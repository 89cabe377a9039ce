"""Streams over files that land in several steps: final output equals the batch result,
restarts neither lose nor repeat rows, and bad replies do not stop ingestion."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import drift as drift_ops
from tidewatch import schemas
from tidewatch.plans import feeds, streams
from tidewatch.streaming import ingest, monitor, repeats, retrain


def land_in_steps(table_path, landing, key, steps):
    """Split a stored table into ``steps`` files ordered by ``key``; returns a function that
    lands the next file."""
    table = pq.read_table(table_path).sort_by(key)
    size = -(-table.num_rows // steps)
    chunks = [table.slice(i * size, size) for i in range(steps)]
    os.makedirs(landing, exist_ok=True)
    state = {"i": 0}

    def land_next():
        pq.write_table(chunks[state["i"]], os.path.join(landing, f"part-{state['i']:03d}.parquet"))
        state["i"] += 1
    return land_next


@pytest.fixture()
def feed_path():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "feed_responses.parquet")


def test_feed_stream_equals_batch_across_restarts(spark, tmp_path, feed_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_next = land_in_steps(feed_path, landing, "landed_at", 3)
    for _ in range(3):
        land_next()
        ingest.await_all(ingest.stream_articles(spark, landing, f"{out}/docs", f"{out}/ck", every=None,
                                                outcomes=f"{out}/outcomes"))
    ingest.await_all(ingest.stream_articles(spark, landing, f"{out}/docs", f"{out}/ck", every=None,
                                            outcomes=f"{out}/outcomes"))
    cols = feeds.DOCUMENT_COLUMNS
    streamed = spark.read.parquet(f"{out}/docs").select(*cols)
    batch = feeds.feed_documents(spark.read.parquet(feed_path)).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    outcomes = {r.outcome for r in spark.read.parquet(f"{out}/outcomes").collect()}
    assert "malformed" in outcomes and "ok" in outcomes


def brute_force_first_sightings(rows):
    """The 24-hour rule applied directly to every pair of occurrences."""
    kept = set()
    for a in rows:
        seen_before = any(
            b is not a and (b.title, b.description) == (a.title, a.description) and (
                a.fetched_at - b.fetched_at <= dt.timedelta(hours=24) and b.fetched_at < a.fetched_at
                or (b.fetched_at == a.fetched_at and (b.response_id, b.position) < (a.response_id, a.position)))
            for b in rows)
        if not seen_before:
            kept.add((a.response_id, a.position))
    return kept


def test_repeat_filter_stream_matches_brute_force(spark, tmp_path, feed_path):
    from tidewatch.sources import feed
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_next = land_in_steps(feed_path, landing, "landed_at", 4)

    def check():
        repeats.stream_occurrences(spark, landing, f"{out}/seen", f"{out}/ck", every=None).awaitTermination()
        kept = repeats.first_sightings(repeats.recorded_occurrences(spark, f"{out}/seen")).collect()
        articles = feed.article_text(feed.parse_feed(spark.read.parquet(landing))).where(F.col("fetched_at").isNotNull())
        assert {(r.response_id, r.position) for r in kept} == brute_force_first_sightings(articles.collect())
        assert len(kept) == len({(r.response_id, r.position) for r in kept})

    for _ in range(4):
        land_next()
        check()
    # A reply that lands five days late still counts as an earlier sighting of its articles.
    stored = spark.read.parquet(landing)
    late = (stored.where("body LIKE '%title%' AND fetched_at IS NOT NULL").limit(1)
            .withColumns({"response_id": F.lit(-5).cast("long"), "fetched_at": F.expr("fetched_at - INTERVAL 1 HOUR"),
                          "landed_at": F.expr("landed_at + INTERVAL 5 DAYS")}))
    pq.write_table(late.toArrow(), os.path.join(landing, "part-late.parquet"))
    check()


def reply(response_id, landed_at, title):
    """A made-up feed reply with one article."""
    body = '{"status": "ok", "articles": [{"title": "%s", "description": "d"}]}' % title
    return (response_id, dt.datetime(2024, 3, 1), landed_at, "made-up", body)


def test_late_unique_replies_are_stored_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    steps = [[reply(1, dt.datetime(2024, 3, 9), "a"), reply(1, dt.datetime(2024, 3, 9), "a")],
             [reply(2, dt.datetime(2024, 3, 2), "b")], [reply(1, dt.datetime(2024, 3, 9), "a"), reply(3, dt.datetime(2024, 3, 5), "c")]]
    for rows in steps:
        spark.createDataFrame(rows, schemas.FEED_RESPONSES).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run is a restart without new input
            ingest.await_all(ingest.stream_articles(spark, landing, f"{out}/docs", f"{out}/ck", every=None))
            ingest.stream_headlines(spark, landing, f"{out}/heads", f"{out}/hck", [], every=None).awaitTermination()
    assert sorted(r.text for r in ingest.ingested_documents(spark, f"{out}/docs").collect()) == ["a d", "b d", "c d"]
    assert sorted(r.text for r in ingest.ingested_documents(spark, f"{out}/heads").collect()) == ["a", "b", "c"]


def test_rows_of_an_interrupted_batch_are_not_read(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    new = spark.createDataFrame([reply(1, dt.datetime(2024, 3, 9), "a")], schemas.FEED_RESPONSES)
    # What a batch leaves that stops before it lists its replies.
    (ingest.article_documents(new).withColumn("attempt", F.lit("stopped")).write
     .partitionBy("language", "date", "attempt").parquet(f"{out}/docs"))
    assert ingest.ingested_documents(spark, f"{out}/docs").count() == 0
    new.write.parquet(landing)
    ingest.await_all(ingest.stream_articles(spark, landing, f"{out}/docs", f"{out}/ck", every=None))
    assert ingest.ingested_documents(spark, f"{out}/docs").count() == 1


@pytest.mark.parametrize("as_folder", [True, False])
def test_replays_follow_their_table(spark, tmp_path, as_folder):
    """Tables of one or many files are read whole; added files are taken in, changed ones anew."""
    tables = str(tmp_path / "tables")
    folder = f"{tables}/feed_responses.parquet" if as_folder else tables
    os.makedirs(folder)

    def write(name, *replies):
        pq.write_table(spark.createDataFrame(list(replies), schemas.FEED_RESPONSES).toArrow(), f"{folder}/{name}")

    def titles():
        stored, sighted = (sorted(r.text.removesuffix(" d") for r in job(spark, tables).collect())
                           for job in (streams.feed_ingest_stream, streams.repeat_article_filter_stream))
        assert stored == sighted
        return stored

    first = "part-0.parquet" if as_folder else "feed_responses.parquet"
    write(first, reply(1, dt.datetime(2024, 3, 1), "a"))
    assert titles() == ["a"]
    if as_folder:
        write("part-1.parquet", reply(2, dt.datetime(2024, 3, 1), "b"))
        assert titles() == ["a", "b"]
    write(first, reply(1, dt.datetime(2024, 3, 1), "changed"), reply(3, dt.datetime(2024, 3, 1), "more"))
    assert titles() == (["b"] if as_folder else []) + ["changed", "more"]


def test_anomaly_stream_equals_batch(spark, tmp_path):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "drift_scores.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_next = land_in_steps(path, landing, "score_id", 2)
    scores = spark.read.parquet(path)
    cutoff = "2024-04-01 00:00:00"
    baseline = drift_ops.anomaly_baseline(scores, F.lit(cutoff).cast("timestamp"))
    for _ in range(2):
        land_next()
        monitor.stream_anomalies(spark, landing, baseline, f"{out}/a", f"{out}/ck", F.lit(cutoff).cast("timestamp"),
                                 every=None).awaitTermination()
    streamed = spark.read.parquet(f"{out}/a")
    batch = drift_ops.drift_anomalies(scores, F.lit(cutoff).cast("timestamp"))
    assert streamed.count() == batch.count()
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_retrain_replay_publishes_once_per_batch(spark, tmp_path):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "articles.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_next = land_in_steps(path, landing, "doc_id", 2)
    fit = retrain.refit_keywords(k=5)
    from tidewatch.sources import store
    land_next()
    retrain.stream_retrain(spark, landing, f"{out}/h", f"{out}/t", f"{out}/ck", fit, every=None).awaitTermination()
    retrain.stream_retrain(spark, landing, f"{out}/h", f"{out}/t", f"{out}/ck", fit, every=None).awaitTermination()
    assert [v for v, _ in store.committed_versions(spark, f"{out}/t")] == [0]
    land_next()
    retrain.stream_retrain(spark, landing, f"{out}/h", f"{out}/t", f"{out}/ck", fit, every=None).awaitTermination()
    assert [v for v, _ in store.committed_versions(spark, f"{out}/t")] == [0, 1]
    history = spark.read.parquet(*[p for _, p in store.committed_versions(spark, f"{out}/h")])
    english = spark.read.parquet(path).where("language = 'en' AND cleaned_tokens IS NOT NULL")
    assert history.count() == english.count()
    topics = store.read_latest(spark, f"{out}/t").collect()
    assert sorted(r.topic_id for r in topics) == [0, 1, 2, 3, 4]


def test_continuous_trigger_picks_up_files_as_they_land(spark, tmp_path, feed_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_next = land_in_steps(feed_path, landing, "landed_at", 2)
    land_next()
    queries = ingest.stream_articles(spark, landing, f"{out}/docs", f"{out}/ck", every="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        first = spark.read.parquet(f"{out}/docs").count()
        land_next()
        for q in queries:
            q.processAllAvailable()
        total = spark.read.parquet(f"{out}/docs").count()
    finally:
        for q in queries:
            q.stop()
    assert 0 < first < total
    assert total == feeds.feed_documents(spark.read.parquet(feed_path)).count()
