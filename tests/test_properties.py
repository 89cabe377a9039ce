"""Properties of the tokenizers over arbitrary text, including odd white space and marks."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.functions import text as tx

ALPHABET = st.sampled_from(list("abcXYZ\u00e9\u00ef'-.,!0129 \t\n\x0b\x0c\r\x1c\xa0\u2002\u3000_")
                           + ["\u092d\u093e\u0930\u0924", "\u0ba4\u0bae\u0bbf\u0bb4\u0bcd", "cannot"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=8)


@settings(max_examples=10, deadline=None)
@given(TEXTS)
def test_tokenizer_outputs_have_their_shape(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = df.select(
        "text",
        tx.letter_runs(F.col("text")).alias("letters"),
        tx.english_words(F.col("text")).alias("english"),
        tx.space_split(F.col("text"), F.lit(False)).alias("raw_spaces"),
        tx.space_split(F.col("text"), F.lit(True)).alias("clean_spaces"),
        tx.unicode_words(F.col("text")).alias("unicode")).collect()
    for r in rows:
        assert all(re.fullmatch(r"[a-z]{2,}", t) for t in r.letters)
        assert all(re.fullmatch(r"[a-z]+", t) for t in r.english)
        for tokens in (r.raw_spaces, r.clean_spaces):
            assert all(" " not in t and t.strip() != "" for t in tokens)
        assert all(not re.search(r"[0-9\s]", t) for t in r.unicode)
        # Letters tokens are letter runs of the lowercased text, or the two halves of "cannot".
        assert set(r.letters) <= set(re.findall(r"[a-z]+", r.text.lower())) | {"can", "not"}
