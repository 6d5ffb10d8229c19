"""Streaming queries over replayed topic folders, run to the end of their input.

Each function takes ``(spark, tables_dir)``, streams ``event_messages.parquet`` and/or
``activity_messages.parquet`` from ``tables_dir`` as topics, runs its job with the ``availableNow``
trigger into a new folder under the session's checkpoint root (``spark.checkpoint.dir``), and
returns what the job's sink holds at the end.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import parsing
from ..session import scratch_path, table_path
from ..schemas import RESULTS_TOPIC
from ..sources.topics import TopicSink, read_topic
from . import alerts, jobs, runner

EVENTS = "event_messages"
ACTIVITY = "activity_messages"


def _src(tables_dir: str, name: str) -> jobs.TopicSource:
    # A dump is one file, read by one or two tasks: spread its records before parsing.
    return jobs.TopicSource(table_path(tables_dir, name), spread=True)


def _read_stream_copy(spark, tables_dir, name) -> DataFrame:
    run = scratch_path(spark, f"read-{name}")
    runner.run_all(jobs.read_topic_job(spark, _src(tables_dir, name), f"{run}/records", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/records")


def read_event_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the session-event topic from the earliest offset into a table of distinct text records."""
    return _read_stream_copy(spark, tables_dir, EVENTS)


def read_activity_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the activity topic from the earliest offset into a table of distinct text records."""
    return _read_stream_copy(spark, tables_dir, ACTIVITY)


def streaming_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per event type in update mode; the newest emitted row of each type."""
    run = scratch_path(spark, "streaming-event-counts")
    runner.run_all(jobs.event_counts_job(spark, _src(tables_dir, EVENTS), f"{run}/updates", f"{run}/checkpoint"))
    return runner.latest_per_key(spark.read.parquet(f"{run}/updates"), ["event_type"]).select("event_type", "count")


def streaming_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exact spend per user in update mode; the newest emitted row of each user."""
    run = scratch_path(spark, "streaming-user-spend")
    runner.run_all(jobs.user_spend_job(spark, _src(tables_dir, ACTIVITY), f"{run}/updates", f"{run}/checkpoint"))
    return runner.latest_per_key(spark.read.parquet(f"{run}/updates"), ["user_id"]).select("user_id", "total_spend")


def streaming_event_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-record running count of each event type, kept in checkpointed state."""
    run = scratch_path(spark, "event-count-changelog")
    runner.run_all(jobs.event_changelog_job(spark, _src(tables_dir, EVENTS), runner.batch_writer(f"{run}/out"), f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("event_type", "count")


def streaming_user_spend_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-purchase exact running spend of each user, kept in checkpointed state."""
    run = scratch_path(spark, "user-spend-changelog")
    runner.run_all(jobs.spend_changelog_job(spark, _src(tables_dir, ACTIVITY), runner.batch_writer(f"{run}/out"), f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "user_id", "amount", "total_spend")


def _ingest(spark, tables_dir, name, typed) -> DataFrame:
    run = scratch_path(spark, f"ingest-{name}")
    runner.run_all(jobs.ingest_job(spark, _src(tables_dir, name), f"{run}/table", f"{run}/quarantine",
                                   f"{run}/checkpoint", typed))
    return jobs.read_upsert_table(spark, f"{run}/table", ["partition", "offset"]).drop("topic")


def ingest_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the session-event topic into a typed table keyed by (partition, offset), quarantining malformed records."""
    return _ingest(spark, tables_dir, EVENTS, parsing.typed_user_events).select(
        "partition", "offset", "event_id", "event_type", "user_id", "timestamp", "session_id")


def ingest_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the activity topic into a typed table keyed by (partition, offset), quarantining malformed records."""
    return _ingest(spark, tables_dir, ACTIVITY, parsing.typed_user_activity).select(
        "partition", "offset", "activity_id", "activity_type", "user_id", "timestamp", "details")


def current_metrics_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest running total per metric and key, upserted from both running-total streams."""
    run = scratch_path(spark, "current-metrics")
    runner.run_all(jobs.running_totals_job(spark, _src(tables_dir, EVENTS), _src(tables_dir, ACTIVITY),
                                           f"{run}/table", f"{run}/checkpoint"))
    return jobs.read_metric_table(spark, f"{run}/table")


def open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that users put in their carts and have neither taken out nor bought since."""
    run = scratch_path(spark, "open-carts")
    runner.run_all(jobs.open_carts_job(spark, _src(tables_dir, ACTIVITY), f"{run}/table", f"{run}/checkpoint"))
    return jobs.read_open_carts(spark, f"{run}/table")


def traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in which an event type came in far more often than in the hour before."""
    run = scratch_path(spark, "traffic-alerts")
    runner.run_all(alerts.traffic_alerts_job(spark, _src(tables_dir, EVENTS), f"{run}/table", f"{run}/checkpoint"))
    return alerts.read_alerts(spark, f"{run}/table")


def running_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event, purchase, running count and running spend as log lines."""
    run = scratch_path(spark, "running-trace")
    runner.run_all(jobs.running_trace_job(spark, _src(tables_dir, EVENTS), _src(tables_dir, ACTIVITY),
                                          f"{run}/lines", f"{run}/checkpoint"))
    lines = spark.read.text(f"{run}/lines/events").unionByName(spark.read.text(f"{run}/lines/activity"))
    return lines.select(F.col("value").alias("line"))


RESULT_FIELDS = ("metric STRING, event_type STRING, user_id STRING, count BIGINT, total_spend DOUBLE, "
                 "updated_at STRING")


def running_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running totals published as JSON messages; the messages of the results topic read back."""
    run = scratch_path(spark, "running-metrics")
    runner.run_all(jobs.running_metrics_job(spark, _src(tables_dir, EVENTS), _src(tables_dir, ACTIVITY),
                                            f"{run}/lines", TopicSink(RESULTS_TOPIC, f"{run}/results"), f"{run}/checkpoint"))
    msgs = read_topic(spark, f"{run}/results")
    return msgs.select(F.from_json("value", RESULT_FIELDS, {"allowNonNumericNumbers": "true"}).alias("m")).select("m.*")


def _closed(spark, tables_dir, name, kind, run) -> DataFrame:
    source, marker = _src(tables_dir, name), f"{run}/end"
    for _ in range(2):  # the topic, then what marks its end
        runner.run_all(jobs.closed_window_job(spark, source, f"{run}/out", f"{run}/checkpoint", marker, kind))
        jobs.end_input(spark, marker, source)
    return spark.read.parquet(f"{run}/out").drop("batch_id")


def closed_window_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second event counts emitted once per window, when it closes; the last ones at end of input."""
    return _closed(spark, tables_dir, EVENTS, "events", scratch_path(spark, "closed-window-events"))


def closed_window_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second user spend emitted once per window, when it closes; the last ones at end of input."""
    return _closed(spark, tables_dir, ACTIVITY, "spend", scratch_path(spark, "closed-window-spend"))


METRIC_FIELDS = "metric STRING, metric_key STRING, metric_value DOUBLE, updated_at TIMESTAMP"


def _published(spark: SparkSession, results: TopicSink) -> DataFrame:
    """The metric rows that a reader finds in a results topic."""
    fields = F.from_json("value", METRIC_FIELDS, {"timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSS]"})
    return read_topic(spark, results.path).select(fields.alias("m")).select("m.*")


def windowed_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tables over both topics, both windowed metrics published as JSON to one results topic."""
    run = scratch_path(spark, "windowed-metrics")
    events, activity, results = _src(tables_dir, EVENTS), _src(tables_dir, ACTIVITY), TopicSink(RESULTS_TOPIC, f"{run}/results")
    for _ in range(2):  # the topics, then what marks their ends
        runner.run_all(jobs.windowed_metrics_job(spark, events, activity, results, f"{run}/checkpoint", f"{run}/end"))
        jobs.end_input(spark, f"{run}/end/events", events)
        jobs.end_input(spark, f"{run}/end/spend", activity)
    return _published(spark, results)


def _all_published(query, since: datetime, width: timedelta) -> bool:
    """Whether a live query has read its topic to the end and closed the window of its last record."""
    steps = query.recentProgress
    read = lambda step: sum(s.numInputRows for s in step.sources if "FileStreamSource" in s.description)
    moment = lambda text: datetime.fromisoformat(text.replace("Z", "+00:00"))
    last = max([since, *(moment(step.timestamp) for step in steps if read(step))])
    return bool(steps) and not read(steps[-1]) and "watermark" in steps[-1].eventTime \
        and moment(steps[-1].eventTime["watermark"]) >= last + width


def _live(spark: SparkSession, tables_dir: str, run: str, out: str | TopicSink) -> None:
    since = datetime.now(timezone.utc)
    queries = jobs.live_windowed_metrics_job(spark, _src(tables_dir, EVENTS), _src(tables_dir, ACTIVITY), out, f"{run}/checkpoint")
    runner.run_all(queries, until=lambda: all(_all_published(q, since, timedelta(seconds=10)) for q in queries))


def live_windowed_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics in 10-second processing-time windows, published as JSON as the clock closes them, until all is counted."""
    run = scratch_path(spark, "live-windowed-metrics")
    results = TopicSink(RESULTS_TOPIC, f"{run}/results")
    _live(spark, tables_dir, run, results)
    return _published(spark, results)


def proc_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped with processing time in a table of 10-second windows that close while input is idle."""
    run = scratch_path(spark, "proc-time-windows")
    _live(spark, tables_dir, run, f"{run}/out")
    return spark.read.parquet(f"{run}/out").drop("batch_id", "source")
