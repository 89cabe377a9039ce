"""Language detection from script and stop-word hits.

Stored language codes are missing or inconsistent ('EN', 'en ', 'Hi', ''), so a document's
language is recomputed from its text: Devanagari or Tamil script when it dominates, otherwise
the Latin-script stop list with most hits.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import text_or_empty

DEVANAGARI = r"[\x{0900}-\x{097F}]"
TAMIL = r"[\x{0B80}-\x{0BFF}]"
ASCII_LETTER = r"[A-Za-z]"
_LATIN_WORD = re.compile(r"^[a-z']+$")


def latin_script(words: Sequence[str]) -> bool:
    """A stop list is Latin-script when most of its words are written in ASCII letters."""
    return bool(words) and sum(bool(_LATIN_WORD.match(w)) for w in words) * 2 > len(words)


def stop_word_votes(tokens: Column, lists: Mapping[str, Sequence[str]]) -> Column:
    """The language whose list has most hits among ``tokens`` (ties to the smaller code),
    or 'unknown' without any hit."""
    best_code, best_hits = F.lit("unknown"), F.lit(0)
    for code in sorted(lists):
        hits = F.size(F.filter(tokens, lambda t: t.isin(sorted(set(lists[code])))))
        best_code = F.when(hits > best_hits, F.lit(code)).otherwise(best_code)
        best_hits = F.greatest(best_hits, hits)
    return best_code


def detect_language(docs: DataFrame, latin_lists: Mapping[str, Sequence[str]]) -> DataFrame:
    text = text_or_empty(F.col("text"))
    d = F.regexp_count(text, F.lit(DEVANAGARI))
    t = F.regexp_count(text, F.lit(TAMIL))
    letters = F.regexp_count(text, F.lit(ASCII_LETTER))
    tokens = F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), F.lit(0))
    detected = (F.when((d > 0) & (d >= t) & (d > letters), "hi")
                .when(t > letters, "ta")
                .otherwise(stop_word_votes(tokens, latin_lists)))
    return docs.select("doc_id", F.col("language").alias("stored_language"), detected.alias("detected"))
