"""Alerts for minutes in which an event type comes in far more often than usual.

The stream's state holds the count of every type and minute. Each micro-batch brings a table of these counts up to date and
judges again, from the earliest minute it changed on, every minute that it can have altered. So alerts appear while the
stream runs, and late records add, change or withdraw them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import parsing
from ..sources.topics import distinct_records
from . import runner
from .jobs import ARRIVED_AT, TopicSource, topic_stream
from .tables import DELETED, KeyedTable, this_batch

USUAL_MINUTES = 60   # a minute is compared with the average of as many minutes before it
LEAST_RECORDS = 10   # fewer records in a minute are no alert
TIMES_USUAL = 3      # nor is a count of up to this many times the usual one

KEYS = ["event_type", "minute"]


def minute_counts(spark: SparkSession, source: str | TopicSource, max_files: int | None = None) -> DataFrame:
    """Distinct records per event type, parse errors included, and UTC minute of arrival; a stream in update mode."""
    parsed = parsing.classify_user_events(topic_stream(spark, source, max_files), keep=[ARRIVED_AT])
    rows = distinct_records(parsed.select("topic", "partition", "offset", "event_type", F.date_trunc("minute", ARRIVED_AT).alias("minute")))
    return rows.groupBy(*KEYS).agg(F.count("*").alias("count"))


def judged(counts: DataFrame) -> DataFrame:
    """``counts`` with ``usual``, the type's average over the minutes before, and whether the minute is an ``alert``.

    ``counts`` need a column ``earliest``, the first minute of all. Minutes that lack a full hour before them are no alerts.
    """
    number = F.unix_seconds("minute") / F.lit(60)
    rows = counts.withColumn("number", number.cast("long"))
    before = Window.partitionBy("event_type").orderBy("number").rangeBetween(-USUAL_MINUTES, -1)
    rows = rows.withColumn("past", F.coalesce(F.sum("count").over(before), F.lit(0)))
    full = F.col("number") >= F.unix_seconds("earliest") / F.lit(60) + USUAL_MINUTES
    alert = full & (F.col("count") >= LEAST_RECORDS) & (F.col("count") * USUAL_MINUTES > F.col("past") * TIMES_USUAL)
    return rows.select(*KEYS, "count", (F.col("past") / USUAL_MINUTES).alias("usual"), alert.alias("alert"))


def _alert_table(spark: SparkSession, table: str, buckets: int) -> KeyedTable:
    return KeyedTable(spark, table, KEYS, "event_type STRING, minute TIMESTAMP, count BIGINT, usual DOUBLE", buckets)


def traffic_alerts_job(spark: SparkSession, source: str | TopicSource, table: str, checkpoint: str, max_files: int | None = None,
                       trigger: str | None = None, buckets: int = 16) -> list:
    """Keep a table of alerts while the stream runs; read it with ``read_alerts``. ``checkpoint`` also holds the counts."""
    counts = KeyedTable(spark, f"{checkpoint}/minute-counts", KEYS, "event_type STRING, minute TIMESTAMP, count BIGINT", buckets)
    alerts = _alert_table(spark, table, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        run, batch = this_batch(batch, batch_id), batch.persist()
        try:
            counts.merge(batch, run)
            now = counts.read()
            # An earlier first minute of all is itself a change, so what it allows is judged too.
            changed, earliest = batch.agg(F.min("minute").alias("changed")), now.agg(F.min("minute").alias("earliest"))
            near = now.join(F.broadcast(changed), F.col("minute") >= F.col("changed") - F.expr(f"INTERVAL {USUAL_MINUTES} MINUTES"))
            rows = judged(near.join(F.broadcast(earliest), F.col("minute") >= F.col("earliest")))
            again = rows.join(F.broadcast(changed), F.col("minute") >= F.col("changed"))
            alerts.merge(again.select(*KEYS, "count", "usual", (~F.col("alert")).alias(DELETED)), run)
        finally:
            batch.unpersist()

    return [runner.start(minute_counts(spark, source, max_files), checkpoint, mode="update", sink=write, trigger=trigger)]


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return _alert_table(spark, table, 1).read()
