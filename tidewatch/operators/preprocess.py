"""Corpus preprocessing: the letters, lemma and spaces profiles as DataFrame steps.

Word lists (stop words, lemma lexicon, irregular forms) are dictionaries of a language: their size
doesn't depend on the corpus. They are read once and become hash-set lookups inside the plan, so
tokenizing stays a narrow, shuffle-free projection however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import text as tx

def stop_list(stop_words: DataFrame, language: str = "en", list_name: str = "letters") -> list[str]:
    """Distinct words of one stop list."""
    rows = (stop_words.where((F.col("language") == language) & (F.col("list_name") == list_name))
            .select("word").where(F.col("word").isNotNull()).distinct().collect())
    return sorted(r.word for r in rows)


def lemma_tables(lexicon: DataFrame, exceptions: DataFrame) -> tuple[list[str], dict[str, list[str]]]:
    """The lemma lexicon and the irregular-form table (a form may have several lemmas)."""
    lemmas = lexicon.select("lemma").where(F.col("lemma").isNotNull()).distinct().collect()
    pairs = exceptions.select("form", "lemma").where(F.col("form").isNotNull() & F.col("lemma").isNotNull()).distinct().collect()
    table: dict[str, list[str]] = {}
    for r in pairs:
        table.setdefault(r.form, []).append(r.lemma)
    return sorted(r.lemma for r in lemmas), {k: sorted(v) for k, v in table.items()}


def is_language(code: str) -> Column:
    """Exact language match; NULL never matches."""
    return F.coalesce(F.col("language") == code, F.lit(False))


def filter_language(docs: DataFrame, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Documents whose stored language equals one of ``languages`` exactly (case and spaces count)."""
    return docs.where(F.col("language").isin(list(languages)))


def filter_token_state(docs: DataFrame) -> DataFrame:
    """Tag each document by its stored tokens: absent (NULL), empty ([]) or present."""
    tokens = F.col("cleaned_tokens")
    state = (F.when(tokens.isNull(), "absent").when(F.size(tokens) == 0, "empty").otherwise("present"))
    return docs.select("doc_id", state.alias("token_state"),
                       F.when(tokens.isNull(), 0).otherwise(F.size(tokens)).cast("int").alias("n_tokens"))


def tokenize_letters(docs: DataFrame, min_len: int = 2) -> DataFrame:
    """Letters tokenizer on every row, without stop-word removal."""
    return docs.select("doc_id", tx.letter_runs(F.col("text"), min_len).alias("tokens"))


def tokenize_english(docs: DataFrame) -> DataFrame:
    """Lemma-profile English tokenizer on rows whose language is exactly ``en``."""
    return docs.where(is_language("en")).select("doc_id", tx.english_words(F.col("text")).alias("tokens"))


def tokenize_unicode(docs: DataFrame, keep_marks: bool = True) -> DataFrame:
    """Lemma-profile tokenizer on every row that is not exactly ``en`` (NULL language included)."""
    return docs.where(~is_language("en")).select(
        "doc_id", tx.unicode_words(F.col("text"), keep_marks).alias("tokens"))


def tokenize_by_language(docs: DataFrame) -> DataFrame:
    """Spaces tokenizer: English rows cleaned, every row split on the space character."""
    return docs.select("doc_id", tx.space_split(F.col("text"), is_language("en")).alias("tokens"))


def remove_stopwords(docs: DataFrame, words: Sequence[str], tokens_col: str = "cleaned_tokens") -> DataFrame:
    """Drop stop words from the stored tokens of English rows; other rows pass through unchanged."""
    tokens = F.col(tokens_col)
    return docs.select("doc_id", F.when(is_language("en"), tx.without_words(tokens, words))
                       .otherwise(tokens).alias("tokens"))


def letters_tokens(stop: Sequence[str]) -> Column:
    """Letters profile: letter runs of two or more minus the stop list."""
    return tx.without_words(tx.letter_runs(F.col("text")), stop)


ENGLISH_WORDS = "_english_words"


def with_lemma_tokens(docs: DataFrame, stop: Sequence[str], lexicon: Sequence[str], exceptions: dict,
                      out: str = "tokens", keep_marks: bool = True) -> DataFrame:
    """Lemma profile per row: English cleaned, stop-worded and lemmatized; other rows cleaned
    with Unicode classes."""
    staged = docs.withColumn(ENGLISH_WORDS, tx.without_words(tx.english_words(F.col("text")), stop))
    english = tx.noun_lemmas(ENGLISH_WORDS, lexicon, exceptions)
    return staged.withColumn(out, F.when(is_language("en"), english)
                             .otherwise(tx.unicode_words(F.col("text"), keep_marks))).drop(ENGLISH_WORDS)


def spaces_tokens(stop: Sequence[str]) -> Column:
    """Spaces profile: English rows cleaned and stop-worded, every row split on the space."""
    english = is_language("en")
    split = tx.space_split(F.col("text"), english)
    return F.when(english, tx.without_words(split, stop)).otherwise(split)


def preprocess_letters(docs: DataFrame, stop: Sequence[str]) -> DataFrame:
    return docs.where(is_language("en")).select("doc_id", letters_tokens(stop).alias("tokens"))


def preprocess_lemma(docs: DataFrame, stop: Sequence[str], lexicon: Sequence[str], exceptions: dict,
                     languages: Sequence[str] = ("en", "hi", "ta"), keep_marks: bool = True) -> DataFrame:
    rows = docs.where(F.col("language").isin(list(languages)))
    return with_lemma_tokens(rows, stop, lexicon, exceptions, "tokens", keep_marks).select("doc_id", "language", "tokens")


def preprocess_spaces(docs: DataFrame, stop: Sequence[str]) -> DataFrame:
    return docs.select("doc_id", "language", spaces_tokens(stop).alias("tokens"))


def lemmatize_corpus(docs: DataFrame, stop: Sequence[str], lexicon: Sequence[str], exceptions: dict) -> DataFrame:
    """English lemma-profile tokens minus stop words, each replaced by its noun lemma."""
    staged = docs.where(is_language("en")).withColumn(
        ENGLISH_WORDS, tx.without_words(tx.english_words(F.col("text")), stop))
    return staged.select("doc_id", tx.noun_lemmas(ENGLISH_WORDS, lexicon, exceptions).alias("tokens"))


def backfill_tokens(docs: DataFrame, stop: Sequence[str], language: str = "en") -> DataFrame:
    """Fill NULL stored tokens of ``language`` rows with the letters profile; every other row,
    including stored ``[]`` and arrays of blanks, keeps its tokens. Running it on its own output
    changes nothing."""
    pending = is_language(language) & F.col("cleaned_tokens").isNull()
    return docs.withColumn("cleaned_tokens",
                           F.when(pending, letters_tokens(stop)).otherwise(F.col("cleaned_tokens")))
