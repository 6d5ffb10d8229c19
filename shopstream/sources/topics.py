"""Topic readers and writers.

Two transports carry the same envelope columns (``key, value, topic, partition, offset,
timestamp``): a Kafka cluster, or a folder of parquet files. Every reader returns records with
``key`` and ``value`` decoded to text, invalid UTF-8 replaced by U+FFFD, and copies of the same
``(topic, partition, offset)`` removed, since a re-read delivers an identical record again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENVELOPE
from ..session import configure

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def utf8_text(col: Column) -> Column:
    """Bytes as text; each invalid UTF-8 sequence becomes U+FFFD and NULL stays NULL."""
    return F.make_valid_utf8(col.cast("string"))


def decode_records(raw: DataFrame) -> DataFrame:
    """Envelope rows with key and value as text; other envelope columns unchanged."""
    return raw.select(
        "topic", "partition", "offset",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "timestamp",
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Rows equal in these columns are copies of one record, and every column a job derives from a
    record is the same for its copies, so keeping any one is exact. Apply it after narrowing rows
    to the columns a job needs: only those cross the shuffle, and the partial aggregate drops
    copies inside each task before anything moves. A stream keeps only the ids in its state.
    """
    return df.dropDuplicates(["topic", "partition", "offset"])


def read_topic_folder(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """A folder (or a single parquet file) of envelope rows as a batch DataFrame.

    Files in sub-folders (one per writer or micro-batch) belong to the topic too. Parsing is the
    costly step and runs in the scan's tasks; when a dump has fewer splits than the cluster has
    cores (a single small file, say), ``spread`` hashes its rows over all cores by
    ``(partition, offset)`` first; removing copies later reuses that partitioning, so it adds no
    shuffle of its own. A topic folder of realistic size has far more splits than cores and is
    left as it is.
    """
    configure(spark)
    df = spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, "partition", "offset")
    return df


def read_topic_folder_stream(spark: SparkSession, path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of envelope parquet files as a stream, from the first file on."""
    configure(spark)
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        # A stream source watches a folder; a single dump file is read through a name filter.
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# Records per micro-batch of a live Kafka stream. Per-key state functions see one micro-batch of
# a key at a time, so this bounds the largest group a task holds, hot users included.
MAX_OFFSETS_PER_TRIGGER = 5_000_000


def kafka_source_options(topic: str, servers: str, group: str,
                         max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options of a Kafka source that starts at the earliest offset.

    ``min_partitions`` splits topic partitions into more Spark tasks, so that parsing a topic with
    few partitions still uses the whole cluster.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "groupIdPrefix": group,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topic_kafka(spark: SparkSession, topic: str, servers: str, group: str,
                     stream: bool = True, max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
                     min_partitions: int | None = None) -> DataFrame:
    """A Kafka topic from the earliest offset, as a stream or as a bounded batch.

    Needs the Spark Kafka connector on the classpath.
    """
    configure(spark)
    options = kafka_source_options(topic, servers, group, max_offsets_per_trigger, min_partitions)
    if stream:
        reader = spark.readStream.format("kafka").options(**options)
    else:
        options.pop("groupIdPrefix")
        options.pop("maxOffsetsPerTrigger", None)
        reader = spark.read.format("kafka").options(**options)
    return reader.load().select(*[c.name for c in ENVELOPE.fields])


def read_topic(spark: SparkSession, source: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct decoded records of a topic folder (``source`` is its path)."""
    if stream:
        raw = read_topic_folder_stream(spark, source, max_files_per_trigger)
    else:
        raw = read_topic_folder(spark, source)
    return distinct_records(decode_records(raw))


# -- writing ---------------------------------------------------------------------------------

def kafka_sink_options(topic: str, servers: str) -> dict[str, str]:
    """Producer options: wait for all replicas, 3 retries, 10 ms batching."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "10",
    }


def write_topic_kafka(messages: DataFrame, topic: str, servers: str) -> None:
    """Publish ``(key, value)`` rows to a Kafka topic; Kafka's partitioner keeps a key in one partition.

    Needs the Spark Kafka connector on the classpath.
    """
    (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
     .write.format("kafka").options(**kafka_sink_options(topic, servers)).save())


def write_topic_kafka_stream(messages: DataFrame, topic: str, servers: str, checkpoint: str):
    """Publish a stream of ``(key, value)`` rows to a Kafka topic, at least once.

    Needs the Spark Kafka connector on the classpath.
    """
    return (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
            .writeStream.format("kafka").options(**kafka_sink_options(topic, servers))
            .option("checkpointLocation", checkpoint).start())


# Offsets of a folder topic: a writing task has room for this many messages, and a micro-batch for this many offsets.
TASK_OFFSET_BITS, BATCH_OFFSET_BITS = 24, 40


def envelope_rows(messages: DataFrame, topic: str, partitions: int = 3, first_partition: int = 0,
                  first_offset: int = 0) -> DataFrame:
    """Give ``(key, value)`` messages the envelope a broker would: partition, offset and create time.

    A keyed message goes to ``pmod(hash(key), partitions)``; an unkeyed one is spread by its position.
    Offsets grow from ``first_offset`` in the order Spark produced the messages, with gaps between tasks, so
    numbering needs neither a shuffle nor a second pass.
    """
    task, row = F.shiftright("_seq", 33), F.col("_seq").bitwiseAND((1 << 33) - 1)
    place = F.when(row < 1 << TASK_OFFSET_BITS, F.shiftleft(task, TASK_OFFSET_BITS) + row) \
        .otherwise(F.raise_error(F.lit("too many messages in one task; repartition them")).cast("long"))
    keyed = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                            F.monotonically_increasing_id().alias("_seq"))
    return keyed.select(
        "key", "value", F.lit(topic).alias("topic"),
        (F.pmod(F.coalesce(F.when(F.col("key").isNotNull(), F.xxhash64("key")), row), F.lit(partitions))
         + first_partition).cast("int").alias("partition"),
        (place + first_offset).alias("offset"), F.current_timestamp().alias("timestamp"))


def write_topic_folder(messages: DataFrame, path: str, topic: str, partitions: int = 3) -> None:
    """Append ``(key, value)`` messages to a folder topic, after the last offset it holds."""
    rows = envelope_rows(messages, topic, partitions)
    rows.limit(0).write.mode("append").parquet(path)  # so that there is a topic to read
    last = messages.sparkSession.read.schema(ENVELOPE).parquet(path).agg(F.max("offset")).first()[0]
    envelope_rows(messages, topic, partitions, first_offset=0 if last is None else last + 1) \
        .write.mode("append").parquet(path)


@dataclass(frozen=True)
class TopicSink:
    """Where messages are published: a folder topic (``path``), or a Kafka topic when ``servers`` is set.

    Kafka writes wait for all replicas, try again up to 3 times and batch for 10 ms (``kafka_sink_options``). A
    micro-batch that runs again replaces its messages in a folder; in Kafka they arrive a second time.
    """

    topic: str
    path: str = ""
    servers: str | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append a table of ``(key, value)`` messages."""
        if self.servers:
            write_topic_kafka(messages, self.topic, self.servers)
        else:
            write_topic_folder(messages, self.path, self.topic)

    def publish_batch(self, messages: DataFrame, batch_id: int, writer: int = 0) -> None:
        """Publish a micro-batch's messages; streams that share the topic differ in ``writer``, from 0 on.

        In a folder each of them has three partitions and a sub-folder of its own. Messages without a key may come without
        that column.
        """
        if "key" not in messages.columns:
            messages = messages.select(F.lit(None).cast("binary").alias("key"), "value")
        if self.servers:
            write_topic_kafka(messages, self.topic, self.servers)
            return
        rows = envelope_rows(messages, self.topic, first_partition=3 * writer, first_offset=batch_id << BATCH_OFFSET_BITS)
        rows.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/writer={writer}/batch_id={batch_id}")
