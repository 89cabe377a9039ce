"""Keys that stay stable across reruns and partitionings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket of a key: first 8 hex digits of md5('<seed>:<key>') as an unsigned integer,
    modulo ``buckets``. The same key always lands in the same bucket, whatever the partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def article_doc_id(response_id: Column, position: Column) -> Column:
    """A 64-bit document id derived from (reply, position), so re-ingesting a reply gives the
    same ids."""
    return F.xxhash64(response_id, position)
