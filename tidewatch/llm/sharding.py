"""Even shards by k-d tree: near documents together, nearly the same bytes in each shard.

The table is split again and again at a weighted median, along the dimension in which its part is
widest, until every part is one shard. All parts of a level are split together; a median is found
by narrowing down sums over a fixed number of ranges, so the driver sees a few thousand sums and
no rows. Splitting uneven counts of shards 2:3, say, works the same way, with another quantile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import stage

RANGES = 256
# A split between texts may be off by this share of a shard. Equal texts up to the second share of a
# shard stay together, so a split may be off by half of that where it meets such a group.
TOLERANCE, TOGETHER = 0.0005, 0.01
# Coordinates are held in steps of 2**-20, followed by the 32 bits of the text's checksum.
STEPS, CHECKSUMS = 1 << 20, 1 << 32
# Rows numbered by one task at a time.
SLOT_ROWS = 10_000


@dataclass
class _Search:
    """The state of one part's search for the key that splits it."""

    first: int  # its first shard
    shards: int
    target: float  # bytes that belong to the left
    axis: int
    low: int
    width: int
    share: float = 0.0  # of the rows at the key itself, how many go left
    settled: bool = False

    def narrow(self, sums: dict[int, int], shard_bytes: float) -> None:
        at = 0
        while at < RANGES - 1 and sums.get(at, 0) <= self.target:
            self.target -= sums.get(at, 0)
            at += 1
        self.low += at * self.width
        inside = sums.get(at, 0)
        if inside <= (TOGETHER if self.width == 1 else TOLERANCE) * shard_bytes:
            self.low += self.width if self.target > inside / 2 else 0
            self.settled = True
        elif self.width == 1:
            self.share, self.settled = self.target / inside, True
        self.width = -(-self.width // RANGES)


def text_dimensions(text: Column) -> dict[str, Column]:
    """Coordinates from 0 to 1 that equal texts share: length, and how much isn't plain ASCII."""
    text = F.coalesce(text, F.lit(""))
    size = F.octet_length(text)
    return {"length": F.least(F.log2(size + F.lit(16.0)) / 32, F.lit(1.0)),
            "script": F.when(size > 0, 1 - F.length(text) / size).otherwise(0.0)}


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal size.

    Returns a row per input row: ``id_col``, ``size`` (bytes of the text, none for null, and 16),
    ``text_crc32``, ``shard`` (from 0) and ``slot``, a gapless number within the shard. Equal texts
    stay together unless they make up more than a hundredth of a shard. Rows with null or repeated ids
    are dealt like any other. ``dimensions`` are further or other coordinates from 0 to 1.
    """
    spark, text = docs.sparkSession, F.col(f"`{text_col}`").cast("string")
    axes = list((dimensions or text_dimensions(text)).values())
    checksum = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    keys = [F.floor(F.coalesce(axis, F.lit(0.0)) * (STEPS - 1)).cast("long") * CHECKSUMS + checksum for axis in axes]
    rows = stage(docs.select(F.col(f"`{id_col}`").alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                             checksum.alias("text_crc32"), F.array(*keys).alias("keys"), F.lit(0).alias("shard")), "sharding")
    extent = [F.struct(F.min(F.col("keys")[i]).alias("low"), F.max(F.col("keys")[i]).alias("high")).alias(f"axis{i}") for i in range(len(axes))]
    parts, whole, total = {0: shards}, None, 0
    while any(count > 1 for count in parts.values()):
        found = rows.groupBy("shard").agg(F.sum("size").alias("size"), *extent).collect()
        spans = {row["shard"]: [(row[f"axis{i}"]["low"], row[f"axis{i}"]["high"] + 1) for i in range(len(axes))] for row in found}
        if whole is None:
            whole, total = [high - low for low, high in spans.get(0, [(0, 1)] * len(axes))], sum(row["size"] for row in found)
        searches = []
        for row in found:
            count, own = parts[row["shard"]], spans[row["shard"]]
            if count > 1:
                axis = max(range(len(axes)), key=lambda i: (own[i][1] - own[i][0]) / whole[i])
                low, high = own[axis]
                searches.append(_Search(row["shard"], count, row["size"] * (count // 2) / count, axis, low, -(-(high - low) // RANGES)))
        while open_searches := [s for s in searches if not s.settled]:
            states = F.broadcast(spark.createDataFrame([(s.first, s.axis, s.low, s.width) for s in open_searches],
                                                       "shard int, axis int, low long, width long"))
            place = F.floor((F.element_at("keys", F.col("axis") + 1) - F.col("low")) / F.col("width"))
            sums = (rows.join(states, "shard").select("shard", "size", place.alias("place")).where(F.col("place").between(0, RANGES - 1))
                    .groupBy("shard", "place").agg(F.sum("size").alias("size")).collect())
            for search in open_searches:
                search.narrow({r["place"]: r["size"] for r in sums if r["shard"] == search.first}, total / shards)
        halves = [(first, count, count // 2) for first, count in parts.items()]
        parts = {first: half or count for first, count, half in halves} | {first + half: count - half for first, count, half in halves if half}
        if searches:
            cuts = F.broadcast(spark.createDataFrame([(s.first, s.axis, s.low, s.share, s.shards // 2) for s in searches],
                                                     "shard int, axis int, low long, share double, half int"))
            key = F.element_at("keys", F.col("axis") + 1)
            # Each level flips coins of its own for the rows of a text that fills more than a shard.
            coin = F.pmod(F.xxhash64("id", F.lit(len(parts))), F.lit(1 << 30)) / (1 << 30)
            left = F.col("axis").isNull() | (key < F.col("low")) | ((key == F.col("low")) & (coin < F.col("share")))
            rows = rows.join(cuts, "shard", "left").select("id", "size", "text_crc32", "keys",
                                                          F.when(left, F.col("shard")).otherwise(F.col("shard") + F.col("half")).alias("shard"))
    return _numbered(rows, shards).withColumnRenamed("id", id_col)


def _numbered(rows: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0, in many tasks: by groups that start where others end."""
    rows = stage(rows.drop("keys"), "sharded")
    groups = 1 + rows.count() // (shards * SLOT_ROWS)
    rows = rows.withColumn("slots", F.pmod(F.xxhash64("id", "text_crc32", F.lit(7)), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("slots").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "slots").agg(F.count("*").alias("filled")).select(
        "shard", "slots", F.coalesce(F.sum("filled").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "slots").orderBy("id")) - 1
    return (rows.withColumn("number", number).join(starts, ["shard", "slots"])
            .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot")))
