"""Streaming jobs over topic streams.

Every job reads its topics from the earliest offset, keeps progress and state in checkpoints
under the folder it is given, and removes copies of a record (same topic, partition and offset)
after narrowing rows, so only ids and short fields are shuffled. The state store holds a bit per offset, or
record ids where a job has further stateful steps. Every job takes a ``trigger``: without one it works through
what its topics hold now and ends, with one ("10 seconds") it keeps running and looks for new records
that often. Messages go to a ``TopicSink``, a folder or Kafka. Stopping and starting again on the same
checkpoint resumes without resetting or double counting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exact import BASE, collected_parts, exact_parts, part_sums, parts_to_double
from ..operators import encode, metrics, parsing
from ..operators.changelog import running_count_changelog, running_sums
from ..operators.shopping import ADD_TO_CART, CART_STEPS
from ..schemas import EVENT_TYPE_COUNT, METRIC_ROW, USER_TOTAL_SPEND
from ..sources.topics import (TopicSink, decode_records, distinct_records, read_topic_folder, read_topic_folder_stream,
                              read_topic_kafka)
from . import runner, state
from .tables import DELETED, KeyedTable, this_batch

ARRIVED_AT = "arrived_at"
# A replay closes its windows at the end of its input only, so no record of any age is late. Live runs may
# pass a shorter wait, and then fail instead of dropping a record that comes later than that.
REPLAY_WAIT_DAYS = 36500


@dataclass(frozen=True)
class TopicSource:
    """A topic to stream: a folder (``path``), or a Kafka topic when ``servers`` is set.

    ``spread`` hashes each micro-batch by record id over ``spark.sql.shuffle.partitions`` tasks
    before parsing: for dumps with few, large files, whose micro-batches would otherwise be parsed
    by one or two tasks. The hash matches the streaming dedupe's own partitioning, so that shuffle
    is the only one before the dedupe state. A Kafka topic with few partitions uses
    ``min_partitions`` instead, which splits offset ranges without a shuffle.
    """

    path: str = ""
    spread: bool = False
    servers: str | None = None
    topic: str | None = None
    group: str = "shopstream"
    min_partitions: int | None = None


def topic_stream(spark: SparkSession, source: str | TopicSource,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded records of a topic as a stream (copies not yet removed), plus ``arrived_at``."""
    src = source if isinstance(source, TopicSource) else TopicSource(source)
    if src.servers:
        raw = read_topic_kafka(spark, src.topic, src.servers, src.group, stream=True,
                               min_partitions=src.min_partitions)
    else:
        raw = read_topic_folder_stream(spark, src.path, max_files_per_trigger)
    if src.spread:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        raw = raw.repartition(parts, "topic", "partition", "offset")
    return decode_records(raw).withColumn(ARRIVED_AT, F.col("timestamp"))


# -- reading -----------------------------------------------------------------------------------

def read_topic_job(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: str | None = None) -> list:
    """Copy a topic's distinct records, as text, into a parquet table."""
    recs = state.new_records(topic_stream(spark, source).drop(ARRIVED_AT)).select("partition", "offset", "key", "value", "timestamp")
    return [runner.start(recs, checkpoint, path=out, trigger=trigger)]


# -- running totals (update mode) --------------------------------------------------------------

def event_counts_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Running count per event type; in update mode each micro-batch emits the types it changed."""
    parsed = parsing.classify_user_events(topic_stream(spark, source, max_files))
    rows = distinct_records(parsed.select("topic", "partition", "offset", "event_type"))
    return metrics.running_event_counts(rows)


def user_spend_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Running exact spend per user; each micro-batch emits the users it changed with their totals."""
    parsed = parsing.classify_user_activity(topic_stream(spark, source, max_files))
    rows = distinct_records(parsed.select("topic", "partition", "offset", "user_id", "activity_type", "amount"))
    buys = parsing.purchases_of(rows)
    return state.running_total_stream(buys.select("user_id", "amount"), "user_id", "amount", "total_spend")


def event_counts_job(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
                     trigger: str | None = None) -> list:
    """Write each micro-batch's changed counts."""
    counts = event_counts_stream(spark, source, max_files)
    return [runner.start(counts, checkpoint, mode="update", sink=runner.batch_writer(out), trigger=trigger)]


def user_spend_job(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
                   trigger: str | None = None) -> list:
    """Write each micro-batch's changed user totals."""
    return [runner.start(user_spend_stream(spark, source, max_files), checkpoint, sink=runner.batch_writer(out), trigger=trigger)]


def _metric_table(spark: SparkSession, table: str, metric: str, buckets: int) -> KeyedTable:
    return KeyedTable(spark, f"{table}/{metric}", ["metric_key"], METRIC_ROW, buckets)


def _metric_updates(table: KeyedTable, metric: str, key: str, value: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(F.lit(metric).alias("metric"), F.col(key).alias("metric_key"), F.col(value).cast("double")
                                 .alias("metric_value"), F.current_timestamp().alias("updated_at")), this_batch(batch, batch_id))
    return write


def running_totals_job(spark: SparkSession, events_source: str, activity_source: str, table: str, checkpoint_root: str,
                       max_files: int | None = None, trigger: str | None = None, buckets: int = 16) -> list:
    """Both running totals as a live table with one row per metric and key; read it with ``read_metric_table``."""
    counts, spend = (_metric_table(spark, table, m, buckets) for m in (EVENT_TYPE_COUNT, USER_TOTAL_SPEND))
    return [runner.start(event_counts_stream(spark, events_source, max_files), f"{checkpoint_root}/events", mode="update",
                         sink=_metric_updates(counts, EVENT_TYPE_COUNT, "event_type", "count"), trigger=trigger),
            runner.start(user_spend_stream(spark, activity_source, max_files), f"{checkpoint_root}/activity",
                         sink=_metric_updates(spend, USER_TOTAL_SPEND, "user_id", "total_spend"), trigger=trigger)]


def read_metric_table(spark: SparkSession, table: str) -> DataFrame:
    return metrics.combine_metrics(*(_metric_table(spark, table, m, 1).read() for m in (EVENT_TYPE_COUNT, USER_TOTAL_SPEND)))


# -- per-record changelogs ---------------------------------------------------------------------

def _follow(spark: SparkSession, rows: DataFrame, key: str, total_type: str, checkpoint: str,
            add_up: Callable[..., tuple[DataFrame, DataFrame]], deliver: Callable[[DataFrame, int], None], trigger: str | None) -> list:
    """Number or add up each micro-batch's rows from the totals saved by the batches before it, and deliver them.

    The totals lie in a keyed table inside the checkpoint, so both are kept, and thrown away, together. A micro-batch
    is an ordinary table here: the rows of a frequent type or a busy user are spread over many tasks.
    """
    totals = KeyedTable(spark, f"{checkpoint}/running-totals", [key], f"{key} STRING, total {total_type}")

    def write(batch: DataFrame, batch_id: int) -> None:
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return held[-1]

        try:
            run, batch = this_batch(batch, batch_id), hold(batch)
            before, present = totals.read(run), batch.select(key).distinct()
            start = before.join(present, before[key].eqNullSafe(present[key]), "left_semi")
            changes, ends = add_up(batch, start, hold)
            deliver(hold(changes), batch_id)
            totals.merge(ends, run)
        finally:
            for df in held:
                df.unpersist()

    return [runner.start(rows, checkpoint, sink=write, trigger=trigger)]


def event_changelog_job(spark: SparkSession, source: str, deliver: Callable[[DataFrame, int], None], checkpoint: str,
                        max_files: int | None = None, trigger: str | None = None) -> list:
    """Deliver each distinct session-event record with its type's running count: ``deliver(rows, batch_id)``."""
    parsed = parsing.classify_user_events(topic_stream(spark, source, max_files))
    rows = state.new_records(parsed.select("topic", "partition", "offset", "user_id", "event_type", "ts")).drop("topic")

    def add_up(batch: DataFrame, start: DataFrame, hold) -> tuple[DataFrame, DataFrame]:
        changes = running_count_changelog(batch, "event_type", ["partition", "offset"], "count", start=start, hold=hold)
        return changes, changes.groupBy("event_type").agg(F.max("count").alias("total"))

    return _follow(spark, rows, "event_type", "BIGINT", checkpoint, add_up, deliver, trigger)


def spend_changelog_job(spark: SparkSession, source: str, deliver: Callable[[DataFrame, int], None], checkpoint: str,
                        max_files: int | None = None, trigger: str | None = None) -> list:
    """Deliver each distinct purchase with its user's exact running spend: ``deliver(rows, batch_id)``."""
    parsed = parsing.classify_user_activity(topic_stream(spark, source, max_files))
    rows = parsing.purchases_of(state.new_records(parsed.select(
        "topic", "partition", "offset", "user_id", "activity_type", F.col("amount").cast("string")))) \
        .select("partition", "offset", "user_id", F.col("amount").cast("double"))

    def add_up(batch: DataFrame, start: DataFrame, hold) -> tuple[DataFrame, DataFrame]:
        return running_sums(batch, "user_id", ["partition", "offset"], "amount", "total_spend", start, hold)

    return _follow(spark, rows, "user_id", "STRING", checkpoint, add_up, deliver, trigger)


def _write_lines(lines: DataFrame, path: str, batch_id: int) -> None:
    lines.write.mode("overwrite").text(runner.batch_folder(path, batch_id))


def running_trace_job(spark: SparkSession, events_source: str, activity_source: str, lines: str, checkpoint_root: str,
                      max_files: int | None = None, trigger: str | None = None, results: TopicSink | None = None) -> list:
    """Log every event, purchase, running count and running spend as text lines.

    With ``results``, every new count and spend total is also published there as JSON.
    """
    def events(changes: DataFrame, batch_id: int) -> None:
        _write_lines(encode.event_trace_lines(changes), f"{lines}/events", batch_id)
        if results:
            results.publish_batch(encode.event_count_json(changes), batch_id, writer=0)

    def purchases(changes: DataFrame, batch_id: int) -> None:
        _write_lines(encode.spend_trace_lines(changes), f"{lines}/activity", batch_id)
        if results:
            results.publish_batch(encode.user_spend_json(changes), batch_id, writer=1)

    return (event_changelog_job(spark, events_source, events, f"{checkpoint_root}/events", max_files, trigger)
            + spend_changelog_job(spark, activity_source, purchases, f"{checkpoint_root}/activity", max_files, trigger))


def running_metrics_job(spark: SparkSession, events_source: str, activity_source: str, lines: str, results: TopicSink,
                        checkpoint_root: str, max_files: int | None = None, trigger: str | None = None) -> list:
    """The trace job that also publishes every new count and spend total as JSON to one results topic."""
    return running_trace_job(spark, events_source, activity_source, lines, checkpoint_root, max_files, trigger, results)


# -- ingest with quarantine --------------------------------------------------------------------

def ingest_job(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
               typed: Callable[[DataFrame], DataFrame], max_files: int | None = None, trigger: str | None = None) -> list:
    """Load well-formed records into a typed table and malformed ones into a quarantine table.

    Both tables are keyed by ``(partition, offset)``: a record delivered again replaces its row.
    """
    recs = topic_stream(spark, source, max_files)
    rows = typed(recs, keep=["value"])
    ok = F.col(parsing.WELL_FORMED)
    rows = rows.select(*[c for c in rows.columns if c not in ("value", parsing.WELL_FORMED)],
                       F.when(~ok, F.lit(parsing.MALFORMED)).alias("reason"), F.when(~ok, F.col("value")).alias("value"))
    both = distinct_records(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.where(F.col("reason").isNull()).drop("topic", "reason", "value")
             .write.mode("overwrite").parquet(runner.batch_folder(table, batch_id)))
            (batch.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")
             .write.mode("overwrite").parquet(runner.batch_folder(quarantine, batch_id)))
        finally:
            batch.unpersist()

    return [runner.start(both, checkpoint, sink=write, trigger=trigger)]


def read_upsert_table(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    return runner.latest_per_key(spark.read.parquet(table), keys).drop("batch_id")


# -- open carts --------------------------------------------------------------------------------

def _cart_table(spark: SparkSession, table: str, buckets: int) -> KeyedTable:
    return KeyedTable(spark, table, ["user_id", "product"],
                      "user_id STRING, product STRING, added_at TIMESTAMP, price DOUBLE, quantity INT", buckets)


def open_carts_job(spark: SparkSession, source: str | TopicSource, table: str, checkpoint: str, max_files: int | None = None,
                   trigger: str | None = None, buckets: int = 16) -> list:
    """Keep a table of the products in carts; what is taken out or bought is deleted. Read it with ``read_open_carts``.

    The latest step of a user and product is a maximum over time, kept in the stream's state, so records that come late
    or twice cannot bring back a product that has left the cart.
    """
    steps = parsing.shopping_actions(topic_stream(spark, source, max_files), keep=[ARRIVED_AT]).where(
        F.col("activity_type").isin(CART_STEPS) & F.col("user_id").isNotNull() & F.col("product").isNotNull())
    latest = steps.groupBy("user_id", "product").agg(F.max(F.struct(
        F.col(ARRIVED_AT).alias("added_at"), "partition", "offset", "activity_type", "price", "quantity")).alias("step"))
    carts = _cart_table(spark, table, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        carts.merge(batch.select("user_id", "product", "step.added_at", "step.price", "step.quantity",
                                 (F.col("step.activity_type") != ADD_TO_CART).alias(DELETED)), this_batch(batch, batch_id))

    return [runner.start(latest, checkpoint, mode="update", sink=write, trigger=trigger)]


def read_open_carts(spark: SparkSession, table: str) -> DataFrame:
    return _cart_table(spark, table, 1).read()


# -- closed windows ----------------------------------------------------------------------------

def _marker_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)  # so that there is a folder to watch
    return spark.readStream.schema(schema).parquet(folder)


MARK_SCHEMA = "metric_key STRING, amount DOUBLE, arrived_at TIMESTAMP, real INT"


def _clock_stream(spark: SparkSession) -> DataFrame:
    """A row a second with the present time, so that windows close while a topic is idle."""
    beats = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return beats.select(F.lit(None).cast("string").alias("metric_key"), F.lit(None).cast("double").alias("amount"),
                        F.col("timestamp").alias(ARRIVED_AT), F.lit(0).alias("real"))


def end_input(spark: SparkSession, marker_folder: str, source: str | TopicSource, width: str = metrics.TEN_SECONDS) -> None:
    """Mark the end of a replay: a row that moves the watermark just past the last window of the topic so far.

    Records of later windows can follow in another run on the same checkpoint.
    """
    path = source.path if isinstance(source, TopicSource) else source
    last = read_topic_folder(spark, path).agg(F.max("timestamp").alias("last")).where("last IS NOT NULL")
    last.select(F.lit(None).cast("string").alias("metric_key"), F.lit(None).cast("double").alias("amount"),
                (F.col("last") + F.expr(f"INTERVAL {width}") + F.expr(f"INTERVAL {REPLAY_WAIT_DAYS} DAYS")).alias("arrived_at"),
                F.lit(0).alias("real")).write.mode("append").parquet(marker_folder)


def closed_windows(keyed: DataFrame, marker: DataFrame, metric: str, width: str, summed: bool,
                   lateness: str = f"{REPLAY_WAIT_DAYS} days") -> DataFrame:
    """Windowed rows emitted once per window and key, when the watermark passes the window.

    ``keyed`` has ``metric_key``, ``amount`` and ``arrived_at``; marker rows (``real = 0``) only
    move the watermark and never make a row of their own. For sums the state holds one row per
    window, key and size of amounts; all rows of a window close together, so ``finish_windows`` can turn
    each micro-batch's output into metric rows.
    """
    rows = keyed.select("metric_key", "amount", ARRIVED_AT, F.lit(1).alias("real")).unionByName(marker)
    if summed:
        parts = rows.select("metric_key", ARRIVED_AT, "real", *exact_parts(F.col("amount")))
        return (parts.withWatermark(ARRIVED_AT, lateness)
                .groupBy(F.window(ARRIVED_AT, width).alias("w"), "metric_key", BASE)
                .agg(F.sum("real").alias("_n"), *part_sums()))
    agg = (rows.withWatermark(ARRIVED_AT, lateness).groupBy(F.window(ARRIVED_AT, width).alias("w"), "metric_key")
           .agg(F.sum("real").alias("_n")))
    return agg.where(F.col("_n") > 0).select(F.lit(metric).alias("metric"), "metric_key",
                                             F.col("_n").cast("double").alias("metric_value"),
                                             F.col("w.end").alias("updated_at"))


def finish_windows(batch: DataFrame, metric: str) -> DataFrame:
    """Metric rows from the partial sums of closed windows (see ``closed_windows``)."""
    if BASE not in batch.columns:
        return batch
    real = batch.groupBy("w", "metric_key").agg(
        F.sum("_n").alias("_n"),
        collected_parts().alias("_sums"))
    return real.where(F.col("_n") > 0).select(F.lit(metric).alias("metric"), "metric_key",
                                              parts_to_double("_sums").alias("metric_value"),
                                              F.col("w.end").alias("updated_at"))


def typed_event_keys(recs: DataFrame) -> DataFrame:
    typed = parsing.well_formed_only(distinct_records(parsing.typed_user_events(recs, keep=[ARRIVED_AT])))
    return typed.select(F.col("event_type").alias("metric_key"), F.lit(None).cast("double").alias("amount"), ARRIVED_AT)


def typed_purchase_amounts(recs: DataFrame) -> DataFrame:
    buys = parsing.purchase_lines(recs, keep=[ARRIVED_AT])
    return buys.select(F.col("user_id").alias("metric_key"), "amount", ARRIVED_AT)


def _deliver_windows(rows: DataFrame, metric: str, out: str | TopicSink, checkpoint: str, trigger: str | None) -> list:
    """Write closed windows to a table, or publish them as JSON messages."""
    if isinstance(out, TopicSink):
        writer = [EVENT_TYPE_COUNT, USER_TOTAL_SPEND].index(metric)
        sink = lambda batch, batch_id: out.publish_batch(encode.metric_json(finish_windows(batch, metric)), batch_id, writer)
    else:
        sink = runner.batch_writer(out, lambda batch: finish_windows(batch, metric))
    return [runner.start(rows, checkpoint, sink=sink, trigger=trigger)]


def closed_window_job(spark: SparkSession, source: str, out: str | TopicSink, checkpoint: str, marker_folder: str | None,
                      kind: str, width: str = metrics.TEN_SECONDS, max_files: int | None = None, keyed: DataFrame | None = None,
                      lateness: str = f"{REPLAY_WAIT_DAYS} days", trigger: str | None = None) -> list:
    """Windowed event counts (``kind='events'``) or user spend (``'spend'``), each window once, when it closes.

    A replay closes its windows at the end of the input, which ``end_input`` marks in ``marker_folder``. A live run has
    none: there the clock closes them, ``lateness`` after their end, and a record that comes later still fails the job
    (``runner.run_all``) instead of being dropped. ``keyed`` (``metric_key, amount, arrived_at``) replaces the rows
    derived from ``source``, for instance rows selected with SQL from the typed views.
    """
    marker = _marker_stream(spark, marker_folder, MARK_SCHEMA) if marker_folder else _clock_stream(spark)
    if keyed is None:
        recs = topic_stream(spark, source, max_files)
        keyed = typed_event_keys(recs) if kind == "events" else typed_purchase_amounts(recs)
    metric = EVENT_TYPE_COUNT if kind == "events" else USER_TOTAL_SPEND
    return _deliver_windows(closed_windows(keyed, marker, metric, width, kind == "spend", lateness), metric, out, checkpoint, trigger)


# The two windowed metrics as SQL over the typed views; the window itself is cut by the job.
EVENT_KEYS_SQL = """
SELECT event_type AS metric_key, CAST(NULL AS DOUBLE) AS amount, arrived_at
FROM user_events
"""

PURCHASE_AMOUNTS_SQL = """
SELECT user_id AS metric_key, details.price * CAST(details.quantity AS DOUBLE) AS amount, arrived_at
FROM user_activity
WHERE activity_type = 'purchase'
"""


def register_typed_views(spark: SparkSession, events_source: str, activity_source: str) -> None:
    """Declare the typed tables over both topic streams as views, so SQL can query them."""
    parsing.well_formed_only(distinct_records(parsing.typed_user_events(
        topic_stream(spark, events_source), keep=[ARRIVED_AT]))).createOrReplaceTempView("user_events")
    parsing.well_formed_only(distinct_records(parsing.typed_user_activity(
        topic_stream(spark, activity_source), keep=[ARRIVED_AT]))).createOrReplaceTempView("user_activity")


def windowed_metrics_job(spark: SparkSession, events_source: str, activity_source: str, results: TopicSink, checkpoint_root: str,
                         markers: str | None, width: str = metrics.TEN_SECONDS, lateness: str = f"{REPLAY_WAIT_DAYS} days",
                         trigger: str | None = None) -> list:
    """Both windowed metrics at once, selected with SQL from the typed views and published as JSON to one topic.

    ``markers``, ``lateness`` and ``trigger`` as for ``closed_window_job``; each metric has its own folder in ``markers``.
    """
    register_typed_views(spark, events_source, activity_source)
    return [query for kind, sql in (("events", EVENT_KEYS_SQL), ("spend", PURCHASE_AMOUNTS_SQL)) for query in closed_window_job(
        spark, "", results, f"{checkpoint_root}/{kind}", markers and f"{markers}/{kind}", kind, width, keyed=spark.sql(sql),
        lateness=lateness, trigger=trigger)]


# -- processing-time windows -------------------------------------------------------------------

def proc_time_windows(keyed: DataFrame, heartbeat: DataFrame, metric: str, width: str, summed: bool) -> DataFrame:
    """Windows over processing time, closed by the clock: a heartbeat keeps the watermark moving
    while no input arrives, and groups holding only heartbeat rows are dropped after the aggregate."""
    stamped = metrics.with_proc_time(keyed.select("metric_key", "amount", F.lit(1).alias("real")))
    beats = metrics.with_proc_time(heartbeat.select(F.lit(None).cast("string").alias("metric_key"),
                                                    F.lit(None).cast("double").alias("amount"), F.lit(0).alias("real")))
    rows = stamped.unionByName(beats)
    if summed:
        parts = rows.select("metric_key", "proc_time", "real", *exact_parts(F.col("amount")))
        return (parts.withWatermark("proc_time", "0 seconds")
                .groupBy(F.window("proc_time", width).alias("w"), "metric_key", BASE)
                .agg(F.sum("real").alias("_n"), *part_sums()))
    agg = (rows.withWatermark("proc_time", "0 seconds").groupBy(F.window("proc_time", width).alias("w"), "metric_key")
           .agg(F.sum("real").alias("_n")))
    return agg.where(F.col("_n") > 0).select(F.lit(metric).alias("metric"), "metric_key",
                                             F.col("_n").cast("double").alias("metric_value"),
                                             F.col("w.end").alias("updated_at"))


def live_windowed_metrics_job(spark: SparkSession, events_source: str, activity_source: str, out: str | TopicSink,
                              checkpoint_root: str, width: str = metrics.TEN_SECONDS,
                              trigger: str = "1 second", max_files: int | None = None) -> list:
    """Both metrics in processing-time windows, written or published as they close, even while input is idle."""
    heartbeat = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    ev = proc_time_windows(typed_event_keys(topic_stream(spark, events_source, max_files)), heartbeat,
                           EVENT_TYPE_COUNT, width, summed=False)
    sp = proc_time_windows(typed_purchase_amounts(topic_stream(spark, activity_source, max_files)), heartbeat,
                           USER_TOTAL_SPEND, width, summed=True)
    outs = (out, out) if isinstance(out, TopicSink) else (f"{out}/source=events", f"{out}/source=activity")
    return (_deliver_windows(ev, EVENT_TYPE_COUNT, outs[0], f"{checkpoint_root}/events", trigger)
            + _deliver_windows(sp, USER_TOTAL_SPEND, outs[1], f"{checkpoint_root}/activity", trigger))
