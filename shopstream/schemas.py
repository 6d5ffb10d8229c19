"""Column layouts of the topic envelope, the typed tables and the metric outputs."""

from pyspark.sql import types as T

# A record as a Kafka source delivers it; the folder transport stores the same columns.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Purchase details kept by the typed activity table.
DETAILS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
])

USER_EVENTS_FIELDS = ["event_id", "event_type", "user_id", "timestamp", "session_id"]
USER_ACTIVITY_FIELDS = ["activity_id", "activity_type", "user_id", "timestamp"]

# The shared sink shape of the windowed metrics.
METRIC_ROW = "metric STRING, metric_key STRING, metric_value DOUBLE, updated_at TIMESTAMP"

EVENT_TYPE_COUNT = "event_type_count"
USER_TOTAL_SPEND = "user_total_spend"

EVENTS_TOPIC = "user-events"
ACTIVITY_TOPIC = "user-activity"
RESULTS_TOPIC = "aggregated-results"
