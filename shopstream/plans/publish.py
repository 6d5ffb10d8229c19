"""Publishing flat rows as topic messages, and reading published messages back.

The queries write to a new folder topic under the session's checkpoint root and return what a reader
finds there, so that the published shape itself is what gets checked. ``publish_events`` and
``publish_activity`` take any ``TopicSink``, Kafka too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encode, parsing
from ..schemas import ACTIVITY_TOPIC, EVENTS_TOPIC
from ..session import configure, scratch_path, table_path
from ..sources.topics import TopicSink, decode_records, distinct_records, read_topic_folder

EVENT_FIELDS = ("event_id STRING, event_type STRING, user_id STRING, timestamp STRING, session_id STRING, "
                "metadata STRUCT<ip: STRING, user_agent: STRING, page: STRING>")
ACTIVITY_FIELDS = ("activity_id STRING, activity_type STRING, user_id STRING, timestamp STRING, "
                   "details STRUCT<element: STRING, page: STRING, query: STRING, results_count: INT, "
                   "product: STRING, price: DOUBLE, quantity: INT>")


# What a reader finds after publishing (DuckDB, over the flat tables as views): one message per
# row, the key NULL for a NULL or empty user, timestamps as naive UTC text with microseconds.
PUBLISHED_EVENTS_SQL = """
SELECT nullif(user_id, '') AS key, event_id, event_type, user_id,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, session_id, ip, user_agent,
       CASE WHEN event_type = 'page_view' THEN page END AS page
FROM event_records
"""

PUBLISHED_ACTIVITY_SQL = """
SELECT nullif(user_id, '') AS key, activity_id, activity_type, user_id,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS timestamp,
       CASE WHEN activity_type = 'click' THEN element END AS element,
       CASE WHEN activity_type = 'click' THEN page END AS page,
       CASE WHEN activity_type = 'search' THEN query END AS query,
       CASE WHEN activity_type = 'search' THEN results_count END AS results_count,
       CASE WHEN activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart') THEN product END AS product,
       CASE WHEN activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart') THEN price END AS price,
       CASE WHEN activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart') THEN quantity END AS quantity
FROM activity_records
"""

# Read back as the typed activity table: a non-finite price is written as a bare token, which
# makes that message malformed, so the row is gone.
ROUNDTRIP_ACTIVITY_SQL = """
SELECT activity_id, activity_type, user_id,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS timestamp,
       CASE WHEN activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart') THEN product END AS product,
       CASE WHEN activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart') THEN price END AS price,
       CASE WHEN activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart') THEN quantity END AS quantity
FROM activity_records
WHERE NOT coalesce(activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart')
                   AND (isnan(price) OR isinf(price)), false)
"""


def publish_events(rows: DataFrame, sink: TopicSink) -> None:
    """Publish flat session events, keyed by user so that a user's messages share a partition."""
    sink.publish(encode.encode_user_events(rows))


def publish_activity(rows: DataFrame, sink: TopicSink) -> None:
    """Publish flat shopping activity, keyed by user so that a user's messages share a partition."""
    sink.publish(encode.encode_user_activity(rows))


def _read_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    recs = decode_records(read_topic_folder(spark, path))
    return recs.select("key", F.from_json("value", schema, {"allowNonNumericNumbers": "true"}).alias("m"))


def publish_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every ``event_records`` row as a keyed session-event message; return the messages read back."""
    configure(spark)
    path = scratch_path(spark, "user-events-topic")
    publish_events(spark.read.parquet(table_path(tables_dir, "event_records")), TopicSink(EVENTS_TOPIC, path))
    back = _read_back(spark, path, EVENT_FIELDS)
    return back.select("key", "m.event_id", "m.event_type", "m.user_id", "m.timestamp", "m.session_id",
                       "m.metadata.ip", "m.metadata.user_agent", "m.metadata.page")


def publish_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every ``activity_records`` row as a keyed activity message; return the messages read back."""
    configure(spark)
    path = scratch_path(spark, "user-activity-topic")
    publish_activity(spark.read.parquet(table_path(tables_dir, "activity_records")), TopicSink(ACTIVITY_TOPIC, path))
    back = _read_back(spark, path, ACTIVITY_FIELDS)
    return back.select("key", "m.activity_id", "m.activity_type", "m.user_id", "m.timestamp",
                       "m.details.element", "m.details.page", "m.details.query", "m.details.results_count",
                       "m.details.product", "m.details.price", "m.details.quantity")


def topic_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``activity_records`` to an empty folder topic, then read it back as the typed activity table."""
    configure(spark)
    path = scratch_path(spark, "roundtrip-topic")
    publish_activity(spark.read.parquet(table_path(tables_dir, "activity_records")), TopicSink(ACTIVITY_TOPIC, path))
    typed = parsing.well_formed_only(distinct_records(
        parsing.typed_user_activity(decode_records(read_topic_folder(spark, path)))))
    return typed.select("activity_id", "activity_type", "user_id", "timestamp",
                        "details.product", "details.price", "details.quantity")
