"""Fingerprints that tell where texts differ: Merkle trees over paragraphs and sections.

A text is cut at line breaks and clause ends into short paragraphs, and a paragraph whose digest
starts with 0 (one in sixteen) closes a section. Since contents alone decide where sections end, an
edit changes its own section and leaves the others as they are. The root is a digest of the
sections' digests, those are digests of the paragraphs', so equal roots mean equal texts; where roots
differ, only differing sections need to be opened to see which paragraphs changed.

A fingerprint is a string of about half the text's size: the root, then each section as its
digest, its length in characters and, after a colon, its paragraphs, again as digests with lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.expressions import given

# Every character belongs to one match. The first characters of a text are cut at words, so that one
# edit can't change a short text whole.
CLAUSES, WORDS = r"[^,.;:!?|\n]+[,.;:!?|\s]*|[,.;:!?|\s]+", r"\S+\s*|\s+"
HEAD = 128
DIGITS = 8  # of the digests of paragraphs and sections within a fingerprint


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as the empty text, which has no sections."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    paragraphs = F.concat(F.regexp_extract_all(F.substring(text, 1, HEAD), F.lit(WORDS), F.lit(0)),
                          F.regexp_extract_all(F.substring(text, F.lit(HEAD + 1), F.length(text)), F.lit(CLAUSES), F.lit(0)))
    # Whole digests go into the tree; a space after one ends its section, a comma doesn't.
    leaves = F.transform(paragraphs, lambda p: given(F.md5(p), lambda digest: F.concat(
        digest, F.length(p).cast("string"), F.when(digest.startswith("0"), " ").otherwise(","))))
    sections = F.filter(F.split(F.array_join(leaves, ""), " "), lambda s: s != "")

    def branch(section: Column) -> Column:
        short = F.regexp_replace(F.rtrim(section, F.lit(",")), f"([0-9a-f]{{{DIGITS}}})[0-9a-f]{{{32 - DIGITS}}}", "$1")
        return given(short, lambda leaves: F.concat(F.md5(section), _total(F.split(leaves, ",")).cast("string"), F.lit(":"), leaves))

    def tree(branches: Column) -> Column:
        root = F.sha2(F.array_join(F.transform(branches, lambda b: F.substring(b, 1, 32)), ""), 256)
        return F.array_join(F.concat(F.array(root), F.transform(branches, lambda b: F.concat(
            F.substring(b, 1, DIGITS), F.substring(b, F.lit(33), F.length(b))))), " ")

    return given(F.transform(sections, branch), tree)


def root(fingerprint: Column) -> Column:
    """The digest of the whole text."""
    return F.substring_index(fingerprint, " ", 1)


def _branches(fingerprint: Column) -> Column:
    parts = F.split(fingerprint, " ")
    return F.slice(parts, F.lit(2), F.size(parts))


def _leaves(branch: Column) -> Column:
    return F.split(F.substring_index(branch, ":", -1), ",")


def _size(node: Column) -> Column:
    """The length that follows the digest of a section or paragraph."""
    return F.substring(F.substring_index(node, ":", 1), F.lit(DIGITS + 1), F.length(node)).cast("long")


def _total(nodes: Column) -> Column:
    return F.aggregate(nodes, F.lit(0).cast("long"), lambda total, node: total + _size(node))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, by their fingerprints.

    Sections that both have count in full; of the others, the paragraphs that both have. Order and
    repetition don't matter. Equal texts, also empty ones, have likeness 1.
    """

    def compare(trees: Column) -> Column:
        opened = F.struct(*(F.array_distinct(F.flatten(F.transform(F.array_except(trees[x], trees[y]), _leaves))).alias(x) for x, y in ("ab", "ba")))
        whole = _total(F.array_intersect(trees["a"], trees["b"]))
        return given(opened, lambda leaves: F.coalesce(
            2 * (whole + _total(F.array_intersect(leaves["a"], leaves["b"]))) / F.nullif(2 * whole + _total(leaves["a"]) + _total(leaves["b"]), F.lit(0)), F.lit(0.0)))

    return F.when(root(a) == root(b), 1.0).otherwise(given(F.struct(_branches(a).alias("a"), _branches(b).alias("b")), compare))


def locate_edits(pairs: DataFrame, id_col: str = "doc_id", before: str = "before", after: str = "after") -> DataFrame:
    """The paragraphs of each text that its other version lacks, from two columns of fingerprints.

    Returns ``id_col``, ``start`` and ``end`` (characters from 0, end excluded) of every such paragraph.
    Only sections that differ are opened. Paragraphs that moved or are repeated elsewhere count as
    unchanged. Ids should be unique; rows with a null id or fingerprint give nothing.
    """
    rows = pairs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{before}`").alias("before"), F.col(f"`{after}`").alias("after"))
    rows = rows.where(F.col("id").isNotNull() & (root(F.col("before")) != root(F.col("after"))))

    def placed(nodes: DataFrame, *within: str) -> DataFrame:
        earlier = Window.partitionBy("id", *within).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        return nodes.withColumn("start", F.col("start") + F.coalesce(F.sum(_size(F.col("node"))).over(earlier), F.lit(0)))

    def sections(column: str) -> DataFrame:
        return rows.select("id", F.lit(0).cast("long").alias("start"), F.posexplode(_branches(F.col(column))).alias("place", "node"))

    def paragraphs(opened: DataFrame) -> DataFrame:
        return opened.select("id", "start", F.col("place").alias("section"), F.posexplode(_leaves(F.col("node"))).alias("place", "node"))

    old, new = placed(sections("before")), sections("after")
    changed = placed(paragraphs(old.join(new.select("id", "node"), ["id", "node"], "left_anti")), "section")
    kept = paragraphs(new.join(old.select("id", "node"), ["id", "node"], "left_anti")).select("id", "node")
    edits = changed.join(kept, ["id", "node"], "left_anti")
    return edits.select(F.col("id").alias(id_col), "start", (F.col("start") + _size(F.col("node"))).alias("end"))
