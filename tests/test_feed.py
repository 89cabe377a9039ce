"""Feed reply parsing worked cases. The replies below are made up for the test."""

import datetime as dt
import json

import pytest

from tidewatch.plans import feeds
from tidewatch.sources import feed

T0 = dt.datetime(2024, 3, 1, 12, 0)


def reply(rid, articles=None, status="ok", raw=None):
    body = raw if raw is not None else json.dumps({"status": status, "totalResults": 0, "articles": articles})
    return (rid, T0, T0 + dt.timedelta(seconds=5), "wire-central", body)


@pytest.fixture(scope="module")
def replies(spark):
    rows = [reply(1, [{"title": "A", "description": "B"}, {"title": "A", "description": None},
                      {"title": None, "description": "B"}, {"title": None, "description": None},
                      {"title": " ", "description": ""}, {"description": "only"}]),
            reply(2, status="error", raw='{"status": "error", "code": "rateLimited"}'),
            reply(3, []),
            reply(4, raw='{"status": "ok", "articles": [{"title": "cut'),
            reply(5, [{"title": "café", "description": "d"}]),
            reply(5, [{"title": "café", "description": "d"}]),
            reply(6, raw='{"status": "ok", "articles": [{"title": "T"}]} trailing')]
    return spark.createDataFrame(rows, "response_id long, fetched_at timestamp, landed_at timestamp, source string, body string")


def test_article_text(replies):
    got = {(r.response_id, r.position): r.text for r in feed.article_text(feed.parse_feed(replies)).collect()}
    assert got == {(1, 0): "A B", (1, 1): "A ", (1, 2): " B", (1, 5): " only", (5, 0): "café d"}


def test_headline_text(replies):
    got = {(r.response_id, r.position): r.text for r in feed.headline_text(feed.parse_feed(replies)).collect()}
    assert got == {(1, 0): "A", (1, 1): "A", (1, 4): " ", (5, 0): "café"}


def test_outcomes(replies):
    got = {r.response_id: (r.outcome, r.n_articles) for r in feed.reply_outcomes(replies).collect()}
    assert got == {1: ("ok", 6), 2: ("error", 0), 3: ("empty", 0), 4: ("malformed", 0), 5: ("ok", 1),
                   6: ("malformed", 0)}


def test_documents_are_stamped_with_stable_ids(replies):
    docs = feed.stamp_documents(feed.article_text(feed.parse_feed(replies))).collect()
    again = feed.stamp_documents(feed.article_text(feed.parse_feed(replies))).collect()
    assert {(r.response_id, r.position, r.doc_id) for r in docs} == {(r.response_id, r.position, r.doc_id) for r in again}
    assert len({r.doc_id for r in docs}) == len(docs)
    assert all(r.language == "en" and r.cleaned_tokens is None and r.ts == T0 for r in docs)


@pytest.mark.parametrize(("body", "outcome", "titles"), [
    ('{"status":"ok","articles":[{"title":"a"},"s",7,null,{"title":"b"}]}', ("ok", 5), ["a", None, None, None, "b"]),
    ('{"status":"ok","articles":"[{\\"title\\":\\"a\\"}]"}', ("empty", 0), []),
    ('{"status":"ok","articles":{"title":"a"}}', ("empty", 0), []),
    ('{"status":"ok","status":"ok","articles":[{"title":"a"}]}', ("ok", 1), ["a"]),
    ('{"status":"ok","articles":[{"title":"x","title":"a","url":1,"url":2}]}', ("ok", 1), ["a"]),
    ('{"status":"ok","articles":[{"title":5},{"title":true}]}', ("ok", 2), ["5", "true"]),
    ('{"status":"ok","articles":[{"title":"a"}]}}', ("malformed", 0), []),
    ('{"status":"ok","articles":[{"title":"a"}]}]', ("malformed", 0), []),
    ('{"status":"ok","articles":[{"title":"a"}]} {"status":"ok"}', ("malformed", 0), []),
    ('{"status":"ok","articles":[{"title":"a"}]},{"status":"ok"}', ("malformed", 0), []),
    ("{'status':'ok','articles':[{'title':'a'}]}", ("malformed", 0), []),
    ('{"status":"ok"}],[1', ("malformed", 0), []),
    ('1,"articles":[{"title":"a"}]', ("malformed", 0), []),
    ("[]", ("error", 0), []), ("null", ("error", 0), []), ("", ("malformed", 0), []), (None, ("malformed", 0), []),
])
def test_every_kind_of_body_has_its_outcome(spark, body, outcome, titles):
    """The bodies are made up."""
    rows = spark.createDataFrame([(1, T0, T0, "s", body)], "response_id long, fetched_at timestamp, landed_at timestamp, source string, body string")
    assert feed.reply_outcomes(rows).select("outcome", "n_articles").first() == outcome
    assert [r.title for r in feed.parse_feed(rows).orderBy("position").collect()] == titles


def test_a_feed_without_articles_can_be_ingested_twice(spark, tmp_path):
    rows = spark.createDataFrame([reply(1, [])], "response_id long, fetched_at timestamp, landed_at timestamp, source string, body string")
    rows.write.parquet(str(tmp_path / "tables" / "feed_responses.parquet"))
    for _ in range(2):
        assert feeds.feed_ingest_batch(spark, str(tmp_path / "tables")).count() == 0
