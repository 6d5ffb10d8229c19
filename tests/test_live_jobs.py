"""Jobs that keep running, go on after a stop, fail together and publish to Kafka."""

import os
import threading
import time
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from shopstream.operators.changelog import running_sum_changelog
from shopstream.plans import batch, publish
from shopstream.schemas import ENVELOPE
from shopstream.sources.topics import TopicSink, read_topic
from shopstream.streaming import jobs, runner
from shopstream.streaming.state import BLOCK, new_records


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def _raw(spark, tables, name):
    return spark.read.schema(ENVELOPE).parquet(os.path.join(tables, f"{name}.parquet"))


def _await(condition, seconds=60):
    end = time.time() + seconds
    while time.time() < end:
        try:
            if condition():
                return True
        except Exception:  # nothing written yet
            pass
        time.sleep(1)
    return False


def test_changelogs_go_on_over_micro_batches_and_restarts(spark, tables, tmp_path):
    """Offsets arrive in order, in four files over two runs, so every total equals the batch changelog's."""
    raw = _raw(spark, tables, "activity_messages").where("partition = 1")
    src, out, state = (str(tmp_path / name) for name in ("topic", "out", "state"))
    cuts = raw.approxQuantile("offset", [0.25, 0.5, 0.75], 0)
    parts = raw.withColumn("part", sum((F.col("offset") > c).cast("int") for c in cuts))
    for run in ((0, 1), (2, 3)):
        for i in run:
            parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{src}/part-{i}")
            time.sleep(1)  # files are taken by age
        runner.run_all(jobs.spend_changelog_job(spark, src, runner.batch_writer(out), state, max_files=1))
    got = {r.offset: r.total_spend for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 4
    buys = batch._purchases(spark, tables).where("partition = 1")
    assert got == {r.offset: r.t for r in running_sum_changelog(buys, "user_id", ["partition", "offset"], "amount", "t").collect()}


def test_a_live_job_picks_up_files_added_later(spark, tables, tmp_path):
    raw = _raw(spark, tables, "event_messages")
    src, table = str(tmp_path / "topic"), str(tmp_path / "table")
    raw.where("partition = 0").write.parquet(f"{src}/first")
    queries = jobs.running_totals_job(spark, src, src, table, str(tmp_path / "state"), trigger="1 second")
    total = lambda: jobs.read_metric_table(spark, table).where("metric = 'event_type_count'").agg(F.sum("metric_value")).first()[0]
    distinct = lambda rows: rows.select("partition", "offset").distinct().count()
    seen = []

    def done():
        if not seen and total() == distinct(raw.where("partition = 0")):
            raw.where("partition > 0").write.parquet(f"{src}/later")
            seen.append("first file")
        return bool(seen) and total() == distinct(raw)

    end = time.time() + 120
    runner.run_all(queries, until=lambda: time.time() > end or done())
    assert seen and total() == distinct(raw)
    assert not any(q.isActive for q in queries)
    rows = jobs.read_metric_table(spark, table)
    assert rows.count() == rows.select("metric", "metric_key").distinct().count()


def test_if_one_query_fails_the_others_stop(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    source = lambda: spark.readStream.schema("id long").parquet(str(tmp_path / "in"))

    def fail(rows, batch_id):
        raise ValueError("made to fail")

    healthy = runner.start(source(), str(tmp_path / "a"), path=str(tmp_path / "out"), trigger="1 second")
    broken = runner.start(source(), str(tmp_path / "b"), sink=fail, trigger="1 second")
    with pytest.raises(Exception, match="made to fail"):
        runner.run_all([healthy, broken])
    assert not healthy.isActive


def test_live_windows_close_by_the_clock_and_late_records_fail_the_job(spark, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    body = '{"event_id": "e", "event_type": "login", "user_id": "u", "timestamp": "t", "session_id": "s"}'

    def add(offset, age):  # made-up messages
        spark.range(1).select(
            F.lit(None).cast("binary").alias("key"), F.lit(body).cast("binary").alias("value"), F.lit("user-events").alias("topic"),
            F.lit(0).alias("partition"), F.lit(offset).cast("long").alias("offset"),
            (F.current_timestamp() - F.expr(f"INTERVAL {age} SECONDS")).alias("timestamp")).write.mode("append").parquet(src)

    add(0, 0)
    add(1, 0)
    queries = jobs.closed_window_job(spark, src, out, str(tmp_path / "state"), None, "events", width="1 second",
                                     lateness="20 seconds", trigger="1 second")
    failure = []

    def supervise():
        try:
            runner.run_all(queries)
        except RuntimeError as error:
            failure.append(str(error))

    thread = threading.Thread(target=supervise)
    thread.start()
    assert _await(lambda: spark.read.parquet(out).agg(F.sum("metric_value")).first()[0] == 2)
    add(2, 3600)
    thread.join(60)
    if thread.is_alive():
        queries[0].stop()
    assert failure and "after their window had closed" in failure[0]


def test_messages_for_kafka_wait_for_all_replicas(spark, tables, monkeypatch, tmp_path):
    """The connector is absent here, so the writer's format and options are recorded instead of used."""
    calls = []

    def save(writer, *args, **kwargs):
        calls.append((formats[-1], options[-1]))

    formats, options = [], []
    plain_format, plain_options, plain_save = DataFrameWriter.format, DataFrameWriter.options, DataFrameWriter.save
    kafka = TopicSink("user-events", servers="broker:9092")
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "format", lambda self, name: formats.append(name) or plain_format(self, name))
        patch.setattr(DataFrameWriter, "options", lambda self, **o: options.append(o) or plain_options(self, **o))
        patch.setattr(DataFrameWriter, "save", save)
        publish.publish_events(spark.read.parquet(os.path.join(tables, "event_records.parquet")), kafka)
        kafka.publish_batch(spark.createDataFrame([("{}",)], "value string"), 3, writer=1)
    assert DataFrameWriter.save is plain_save
    for name, used in calls:
        assert name == "kafka" and used["topic"] == "user-events" and used["kafka.bootstrap.servers"] == "broker:9092"
        assert (used["kafka.acks"], used["kafka.retries"], used["kafka.linger.ms"]) == ("all", "3", "10")
    assert len(calls) == 2


def test_streams_share_a_folder_topic_without_loss(spark, tmp_path):
    sink = TopicSink("results", str(tmp_path / "topic"))
    for writer in (0, 1):
        for batch_id in (0, 1, 1):  # the last one runs again
            sink.publish_batch(spark.range(5).selectExpr(f"concat({writer}, '-', {batch_id}, '-', id) AS value"), batch_id, writer)
    got = Counter(r.value for r in read_topic(spark, sink.path).collect())
    assert got == Counter(f"{w}-{b}-{i}" for w in (0, 1) for b in (0, 1) for i in range(5))


def test_a_copied_topic_holds_each_record_once_over_batches_and_restarts(spark, tmp_path):
    """Copies within a micro-batch, in a later one and after a restart, on both sides of a block of offsets."""
    offsets = [0, 1, 7, 8, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK + 3, 2 ** 40]
    src, out, state = (str(tmp_path / name) for name in ("topic", "out", "state"))

    def write(name, partition, found):
        rows = [(None, None if o % 2 else b"v%d" % o, "t", partition, o, datetime(2026, 3, 2, microsecond=1000)) for o in found]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{src}/{name}")
        time.sleep(1)  # files are taken by age

    write("a", 0, offsets[:5] * 2)
    write("b", 1, offsets[:3])
    write("c", 0, offsets[3:7])
    runner.run_all(jobs.read_topic_job(spark, src, out, state))
    write("d", 0, offsets[::-1] * 2)
    write("e", 1, offsets[2:4])
    runner.run_all(jobs.read_topic_job(spark, src, out, state))
    got = [(r.partition, r.offset, r.value) for r in spark.read.parquet(out).collect()]
    want = [(p, o, None if o % 2 else f"v{o}") for p, found in ((0, offsets), (1, offsets[:4])) for o in found]
    assert sorted(got, key=lambda r: r[:2]) == want


def test_seen_offsets_refuse_doubles_that_could_be_nan(spark):
    with pytest.raises(ValueError, match="amount"):
        new_records(spark.createDataFrame([], "topic string, partition int, offset long, amount double"))
