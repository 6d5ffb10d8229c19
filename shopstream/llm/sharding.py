"""Dealing documents to shards of limited size by extendible hashing.

A directory maps hash prefixes to shards. All shards start with the prefix length that the total size
asks for; only a shard over the limit is split on another bit, again and again, until it fits. So a
shard's address never depends on the others, and new documents split only the shards they overfill.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.common import read_table, stage

SHARD_BYTES = 16 * 1024 * 1024
HASH_BITS = 62
KEY_BITS = 42  # bits from the document id; the others tell rows with one id apart
BITS_A_PASS = 8


def _prefix(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def _split(cells: DataFrame, shortest: int, longest: int) -> DataFrame:
    """For each cell (rows with one prefix of ``longest`` bits) the shard that holds it, if one fits.

    There is no bit after the last one, so a cell of that length is a shard whatever its size.
    """
    fits = F.lit(None)
    for bits in range(longest, shortest - 1, -1):
        # Windows name the shortest prefix too, so all of them use the same shuffle.
        same = Window.partitionBy("top", F.shiftright("cell", longest - bits))
        size, rows = F.sum("bytes").over(same), F.sum("rows").over(same)
        shard = F.struct(F.lit(bits).alias("bits"), F.shiftright("cell", longest - bits).alias("prefix"),
                         size.alias("bytes"), rows.alias("rows"))
        fits = F.when((size <= F.col("limit")) | (rows == 1) | F.lit(bits == HASH_BITS), shard).otherwise(fits)
    return cells.withColumn("top", F.shiftright("cell", longest - shortest)).select("cell", fits.alias("shard"))


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Deal the rows of ``docs`` (doc_id, text) to shards of at most ``limit`` bytes of text.

    One row per document: doc_id, n_bytes, shard (its hash prefix in binary digits, empty if one shard
    holds all), shard_bytes and shard_rows. A text larger than the limit gets a shard of its own. Rows
    that share a doc_id, or have none, are told apart by further bits, so they can be split as well;
    only rows that agree in all bits stay together in a shard over the limit.
    """
    row_bits = HASH_BITS - KEY_BITS
    low = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << row_bits) - 1)
    high = F.shiftleft(F.xxhash64("doc_id").bitwiseAND((1 << KEY_BITS) - 1), row_bits)
    rows = stage(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             high.bitwiseOR(low).alias("hash")), "shard-rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    shortest = max(0, math.ceil(math.log2(max(1, total / limit))))
    done = []
    while True:
        longest = min(HASH_BITS, shortest + BITS_A_PASS)
        cells = rows.groupBy(_prefix(longest).alias("cell")).agg(F.sum("n_bytes").alias("bytes"),
                                                                 F.count("*").alias("rows"))
        directory = stage(_split(cells.withColumn("limit", F.lit(limit)), shortest, longest), "shard-directory")
        dealt = rows.withColumn("cell", _prefix(longest)).join(directory, "cell")
        done.append(dealt.filter("shard IS NOT NULL"))
        if longest == HASH_BITS or directory.filter("shard IS NULL").isEmpty():
            break
        rows = stage(dealt.filter("shard IS NULL").select("doc_id", "n_bytes", "hash"), "shard-rows")
        shortest = longest + 1
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    digits = F.when(F.col("shard.bits") == 0, "").otherwise(
        F.expr("lpad(bin(shard.prefix), shard.bits, '0')"))
    return result.select("doc_id", "n_bytes", digits.alias("shard"), F.col("shard.bytes").alias("shard_bytes"),
                         F.col("shard.rows").alias("shard_rows"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, at most 16 MiB of text each."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
