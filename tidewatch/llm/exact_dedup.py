"""Exact duplicates, with frequent texts taken out of the shuffle.

Every text is reduced to the SHA-256 digest of its normalised form, and only digests travel. A
Misra-Gries summary (Spark's ``freqItems``) names the digests that may be frequent; their true
counts and winners are then computed, a table whose size the summary bounds, and broadcast, so
that the copies of a text that fills a third of the corpus are settled where they are read. The
remaining digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stage

# Digests making up more than this share of the rows are certain to be settled without a shuffle;
# its inverse bounds the rows of the broadcast table.
FREQUENT_SHARE = 0.001


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone. ``lower`` does that for texts whose characters are all single bytes."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Find for each row the row that stays of its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as the empty text. The
    row with the largest id stays (a null id loses to any other). Returns a row per input row:
    ``id_col``, ``digest`` (binary), ``keep_id``, ``group_size`` and ``kept``. Rows that repeat
    an id with the same text are all marked as kept if the id is. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digests = stage(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(ascii_lower(text), 256)).alias("digest")), "digests")

    candidates = digests.freqItems(["digest"], frequent_share).select(F.explode("digest_freqItems").alias("digest"))
    winners = (digests.join(F.broadcast(candidates), "digest", "left_semi")
               .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    marked = digests.join(F.broadcast(winners), "digest", "left")
    frequent = marked.where(F.col("group_size").isNotNull())
    # Counted down before they meet again, so that the rows of one digest may be dealt to several tasks.
    rest = marked.where(F.col("group_size").isNull()).select("id", "digest")
    others = rest.join(rest.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "digest")
    return (frequent.select("id", "digest", "keep_id", "group_size").unionByName(others.select("id", "digest", "keep_id", "group_size"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id"))).withColumnRenamed("id", id_col))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; ids must be unique."""
    groups = duplicate_groups(docs, id_col, text_col)
    dropped = groups.where(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
