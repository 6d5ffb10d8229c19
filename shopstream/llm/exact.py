"""Exact deduplication by a stateful stream.

Documents are equal when their texts are identical without white space. A stream reads one narrow row
per document; its state, kept in RocksDB without expiry, holds for each digest how many documents had
it and which of them stays, so later batches find the copies of earlier ones. Digests that were hit more than
once are then checked against the full bytes of their texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import ROW, apart_from, read_table, stage, with_row_keys
from shopstream.session import STATE_CONF, scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
FILES_A_BATCH = 1000


def normalised(text: str = "text") -> Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def first_row(rows: DataFrame) -> Column:
    """The row that stays: the longest text, then the smallest id; rows without an id come last. Row keys decide ties."""
    return F.min(F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id",
                          *(c for c in rows.columns if c == ROW)))


def follow_digests(arrivals: DataFrame, table: str, checkpoint: str) -> None:
    """Feed a stream of (doc_id, n_points, digest, and row keys if there are any) to the state; write changed digests, a folder per batch.

    Partial sums before the shuffle leave one row per digest and task, however many copies there are.
    Starting again with the same checkpoint goes on with the next files.
    """
    spark = arrivals.sparkSession
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    groups = arrivals.groupBy("digest").agg(first_row(arrivals).alias("first"), F.count("*").alias("group_size"))

    def write(batch: DataFrame, batch_id: int) -> None:  # overwritten when a batch runs again
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = groups.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current_groups(spark: SparkSession, table: str) -> DataFrame:
    """The last state of every digest: digest, keep_id, group_size, and keep_row if the stream had row keys."""
    groups = spark.read.parquet(table).groupBy("digest").agg(
        F.min("first").alias("first"), F.max("group_size").alias("group_size"))
    keyed = ROW in groups.schema["first"].dataType.names
    return groups.select("digest", F.col("first.doc_id").alias("keep_id"), "group_size",
                         *([F.col(f"first.{ROW}").alias("keep_row")] if keyed else []))


def _same_digest_other_text(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests whose texts differ: equal texts have an equal smallest and largest one."""
    hits = groups.filter("group_size > 1").select("digest")
    texts = docs.select(normalised().alias("plain")).withColumn("digest", digest(F.col("plain")))
    return texts.join(hits.hint("shuffle_hash"), "digest", "left_semi").groupBy("digest") \
        .agg(F.min("plain").alias("low"), F.max("plain").alias("high")).filter("low != high").select("digest")


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, digest.

    Of equal texts the one with the most code points stays, then the smallest doc_id. Exactly one row of a group
    is kept, also where rows tie in both or have no id; a null keep_id means that no row of the group has an id.
    Texts without any content are equal to each other.
    """
    return _find_copies(with_row_keys(docs), digest).drop(ROW)


def _find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The same for rows with keys, which the result holds too."""
    spark = docs.sparkSession
    rows = docs.select(ROW, "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_points"),
                       digest(normalised()).alias("digest"))
    feed = scratch_path(spark, "digest-feed")
    rows.write.parquet(feed)
    rows = spark.read.schema(rows.schema).parquet(feed)
    table, checkpoint = scratch_path(spark, "digest-groups"), scratch_path(spark, "digest-state")
    follow_digests(spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", FILES_A_BATCH).parquet(feed),
                   table, checkpoint)
    groups = stage(current_groups(spark, table), "digest-current")
    found = rows.join(groups, "digest")
    clashes = stage(_same_digest_other_text(docs, groups, digest), "digest-clashes")
    if not clashes.isEmpty():
        plain = docs.select(ROW, "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_points"),
                            normalised().alias("plain")).withColumn("digest", digest(F.col("plain"))) \
            .join(clashes, "digest", "left_semi")
        plain = stage(plain, "digest-clash-rows")
        apart = plain.groupBy("digest", "plain").agg(first_row(plain).alias("first"), F.count("*").alias("group_size")) \
            .select("digest", "plain", F.col("first.doc_id").alias("keep_id"), "group_size", F.col(f"first.{ROW}").alias("keep_row"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            plain.join(apart, ["digest", "plain"]).drop("plain"))
    return found.select(ROW, "doc_id", "keep_id", "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"), "digest")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return find_copies(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the exact copies of documents that stay."""
    def drop(rows: DataFrame) -> DataFrame:
        keyed = stage(with_row_keys(rows), "exact-rows")
        gone = _find_copies(keyed).filter("NOT kept").select(ROW)
        return keyed.join(gone.hint("shuffle_hash"), ROW, "left_anti")

    return apart_from(docs, ["doc_id", "text"], drop)
