"""Worked cases for the three tokenizer profiles, the stop lists and the lemmatizer."""

import pytest
from pyspark.sql import functions as F

from tidewatch.functions import text as tx
from tidewatch.operators import preprocess as pp

HEADLINE = "U.S. markets don't rally: COVID-19 fears"
LINES = "first line\nsecond  line \n end"


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(1, HEADLINE, "en"), (2, LINES, "en"), (3, None, "en"), (4, "", "en"), (5, "the 123", "en"),
            (6, "भारत में चुनाव 2024, नई सरकार।", "hi"), (7, "தமிழ் செய்திகள் 2024!", "ta"),
            (8, "Élan_vital १२३ naïve", "fr"), (9, "I cannot go; cannotx", "EN"), (10, "x 　y", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, language string")


def tokens_of(df, column="tokens"):
    return {r.doc_id: list(r[column]) if r[column] is not None else None for r in df.collect()}


def test_letters_profile(texts):
    got = tokens_of(texts.select("doc_id", tx.letter_runs(F.col("text")).alias("tokens")))
    assert got[1] == ["markets", "don", "rally", "covid", "fears"]
    assert got[2] == ["first", "line", "second", "line", "end"]
    assert got[3] == [] and got[4] == [] and got[5] == ["the"]
    assert got[6] == [] and got[8] == ["lan", "vital", "na", "ve"]
    assert got[9] == ["can", "not", "go", "cannotx"]


def test_letters_profile_with_stop_words(texts):
    got = tokens_of(pp.preprocess_letters(texts, ["don", "the"]))
    assert got[1] == ["markets", "rally", "covid", "fears"]
    assert got[5] == []
    assert 9 not in got


def test_english_lemma_tokenizer(texts):
    got = tokens_of(pp.tokenize_english(texts))
    assert got[1] == ["us", "markets", "dont", "rally", "covid", "fears"]
    assert got[2] == ["first", "line", "second", "line", "end"]
    assert got[5] == ["the"]
    assert set(got) == {1, 2, 3, 4, 5}


def test_unicode_tokenizer_keeps_marks_by_default(texts):
    got = tokens_of(pp.tokenize_unicode(texts))
    assert got[6] == ["भारत", "में", "चुनाव", "नई", "सरकार"]
    assert got[7] == ["தமிழ்", "செய்திகள்"]
    assert got[8] == ["élan_vital", "१२३", "naïve"]
    assert got[10] == ["x", "y"]
    assert 1 not in got and 9 in got


def test_unicode_tokenizer_without_marks(texts):
    got = tokens_of(pp.tokenize_unicode(texts, keep_marks=False))
    assert got[6] == ["भरत", "म", "चनव", "नई", "सरकर"]
    assert got[7] == ["தமழ", "சயதகள"]


def test_spaces_profile_keeps_newlines_inside_tokens(texts):
    got = tokens_of(pp.tokenize_by_language(texts))
    assert got[1] == ["us", "markets", "dont", "rally", "covid", "fears"]
    assert got[2] == ["first", "line\nsecond", "line", "end"]
    assert got[9] == ["i", "cannot", "go;", "cannotx"]
    assert got[10] == ["x 　y"]


def test_stop_words_only_on_english_rows(spark):
    df = spark.createDataFrame([(1, "en", ["the", "cat", "the", "", " "]), (2, "de", ["the", "hund"]),
                                (3, "en", None), (4, "en", [])], "doc_id long, language string, cleaned_tokens array<string>")
    got = tokens_of(pp.remove_stopwords(df, ["the"]))
    assert got == {1: ["cat", "", " "], 2: ["the", "hund"], 3: None, 4: []}


def test_noun_lemmas(spark):
    lexicon = ["market", "fear", "rally", "box", "wolf", "church", "man", "city", "glass", "mouse", "goose"]
    exceptions = {"mice": ["mouse"], "geese": ["goose"]}
    words = ["markets", "fears", "boxes", "wolves", "churches", "men", "cities", "glasses", "glass", "mice",
             "geese", "unknowns", "rally"]
    df = spark.createDataFrame([(1, words)], "doc_id long, tokens array<string>")
    got = df.select(tx.noun_lemmas("tokens", lexicon, exceptions).alias("t")).first().t
    assert got == ["market", "fear", "box", "wolf", "church", "man", "city", "glass", "glass", "mouse",
                   "goose", "unknowns", "rally"]


def test_lemma_profile_worked_case(spark):
    df = spark.createDataFrame([(1, HEADLINE, "en")], "doc_id long, text string, language string")
    got = pp.preprocess_lemma(df, [], ["market", "fear", "rally"], {}).first().tokens
    assert got == ["us", "market", "dont", "rally", "covid", "fear"]


def test_backfill_is_idempotent(spark):
    df = spark.createDataFrame([(1, "Stocks rally", "en", None), (2, "kept", "en", []), (3, "autre", "fr", None),
                                (4, None, "en", None), (5, "x", "en ", None)],
                               "doc_id long, text string, language string, cleaned_tokens array<string>")
    once = pp.backfill_tokens(df, ["the"])
    twice = pp.backfill_tokens(once, ["the"])
    first = tokens_of(once, "cleaned_tokens")
    assert first == {1: ["stocks", "rally"], 2: [], 3: None, 4: [], 5: None}
    assert tokens_of(twice, "cleaned_tokens") == first


def test_a_lexicon_of_600_000_entries_works(spark):
    lexicon = [f"noun{i}" for i in range(600_000)]
    docs = spark.createDataFrame([(1, "nouns", "en")], "doc_id long, text string, language string").withColumn("text", F.lit("nouncats cats men"))
    found = pp.lemmatize_corpus(docs, ["the"], [*lexicon, "cat", "man"], {"mice": ["mouse"]}).first()
    assert found.tokens == ["nouncats", "cat", "man"]
