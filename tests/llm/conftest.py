import os

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with everything that can be odd: nulls, repeats, ties, long texts, and columns
    that bear names which operators use for their own."""
    words = [f"word{i % 977}" for i in range(60_000)]
    rows = [(1, "The cat sat on the mat, don't you know?"), (2, "the CAT sat on the mat, don't you know?"), (2, "the CAT sat on the mat, don't you know?"),
            (3, None), (4, ""), (5, " \n\t "), (None, "no id at all but some words"), (None, None), (6, " ".join(words)),
            (7, "one"), (8, "ONE"), (9, "École é é ΣΑΣ ½ 12.5 a b <|endoftext|> <|ENDOFTEXT|>"), (10, "x" * 5000),
            (11, "H\u0331 J\u030c T\u0308 W\u030a Y\u030a")]  # marks that compose only with the small letter
    docs = spark.createDataFrame(rows, DOCUMENT)
    return docs.selectExpr("*", *(f"CAST(NULL AS STRING) AS {name}" for name in ("id", "block", "kept", "keep_id", "secrets", "family", "shard", "ids", "score")))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
