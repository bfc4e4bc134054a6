"""Assign documents to shards under a byte limit by extendible hashing.

A shard is a prefix of the bits of a document's hash. The directory starts with one shard, and only
a shard above the limit splits, on its next bit, so hot prefixes get longer and the rest stay short.
The directory is computed from the bytes below each fine prefix, not by moving documents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import read_table, written

#: Bits by which the directory looks ahead of an even split, and by which it goes on below full prefixes.
SPARE_BITS = 5
HASH_BITS = 62


def _split(leaves: DataFrame, first: int, last: int, limit: int) -> DataFrame:
    """For each leaf prefix of ``last`` bits, the depth of its shard: the shortest prefix from ``first`` bits that fits."""
    at_depths = leaves.select("leaf", "bytes", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(leaf, {last} - depth)"))
    full = at_depths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    fits = at_depths.join(full.where((F.col("shard_bytes") <= limit) | (F.col("depth") == last)), ["depth", "prefix"])
    return fits.groupBy("leaf").agg(F.min_by(F.struct("depth", "prefix", "shard_bytes"), "depth").alias("shard"))


def assign_shards(docs: DataFrame, limit: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, bytes, shard (its hash prefix as bits, empty for a single shard) and shard_bytes.

    Null texts have 0 bytes. A document larger than the limit gets a shard of its own, the only kind
    above the limit besides rows equal in id and text, which no hash tells apart. Rows that only
    share an id can be split. An empty table gives an empty result.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)
    waiting = written(docs.select(F.col(id_col).alias("id"), hashed.alias("hash"),
                                  F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("bytes")), "sizes")
    total = waiting.agg(F.sum("bytes")).first()[0] or 0
    first, last = 0, min(HASH_BITS, SPARE_BITS + max(0, math.ceil(math.log2(max(total, 1) / limit))))
    placed = None
    while True:
        leaf = F.shiftrightunsigned("hash", HASH_BITS - last)
        leaves = waiting.groupBy(leaf.alias("leaf")).agg(F.sum("bytes").alias("bytes"))
        found = written(waiting.withColumn("leaf", leaf).join(_split(leaves, first, last, limit), "leaf").select(
            "id", "hash", "bytes", "shard.*"), "shards")
        too_full = F.col("shard_bytes") > limit
        done = found if last == HASH_BITS else found.where(~too_full)
        placed = done if placed is None else placed.unionByName(done)
        if last == HASH_BITS or found.where(too_full).isEmpty():
            break
        waiting, first, last = found.where(too_full).select("id", "hash", "bytes"), last + 1, min(HASH_BITS, last + 1 + SPARE_BITS)
    bits = F.expr("if(depth = 0, '', lpad(conv(prefix, 10, 2), depth, '0'))")
    return placed.select(F.col("id").alias(id_col), "bytes", bits.alias("shard"), "shard_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of at most 64 MiB of text for all documents."""
    return assign_shards(read_table(spark, data_dir, "documents"))
