"""Streaming jobs agree with the batch queries, across micro-batches and restarts."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.plans import batch
from shopstream.schemas import ENVELOPE
from shopstream.streaming import jobs, queries, runner


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_topic_copy_equals_batch(spark, tables):
    assert Counter(_rows(queries.read_event_topic(spark, tables))) == Counter(_rows(batch.read_event_topic(spark, tables)))


def test_running_totals_equal_batch(spark, tables):
    assert dict(_rows(queries.streaming_event_counts(spark, tables))) == dict(_rows(batch.running_event_counts(spark, tables)))
    got = dict(_rows(queries.streaming_user_spend(spark, tables)))
    want = dict(_rows(batch.running_user_spend(spark, tables)))
    assert set(got) == set(want) and all(_same(got[k], want[k]) for k in want)
    upsert = {(r.metric, r.metric_key): r.metric_value for r in queries.current_metrics_upsert(spark, tables).collect()}
    assert upsert == ({("event_type_count", k): float(v) for k, v in _rows(batch.running_event_counts(spark, tables))}
                      | {("user_total_spend", k): v for k, v in want.items()})


def test_changelogs(spark, tables):
    assert Counter(_rows(queries.streaming_event_count_changelog(spark, tables))) == Counter(
        _rows(batch.event_count_changelog(spark, tables)))
    got = {(r.partition, r.offset): r for r in queries.streaming_user_spend_changelog(spark, tables).collect()}
    want = {(r.partition, r.offset): r for r in batch.user_spend_changelog(spark, tables).collect()}
    assert set(got) == set(want)
    parts = defaultdict(set)
    for (p, _), r in want.items():
        parts[r.user_id].add(p)
    for k, r in want.items():
        if len(parts[r.user_id]) == 1:
            assert got[k].total_spend == r.total_spend
    last = {}
    for k in sorted(got):
        last[got[k].user_id] = got[k].total_spend
    totals = dict(_rows(batch.running_user_spend(spark, tables)))
    assert all(_same(last[u], t) for u, t in totals.items())


def test_ingest_equals_typed_tables(spark, tables):
    assert Counter(_rows(queries.ingest_user_events(spark, tables))) == Counter(_rows(batch.user_events_table(spark, tables)))
    assert Counter(_rows(queries.ingest_user_activity(spark, tables))) == Counter(
        _rows(batch.user_activity_table(spark, tables)))


def test_closed_windows_equal_batch_windows(spark, tables):
    def metric_rows(df):
        return {(r.metric, r.metric_key, r.updated_at): r.metric_value for r in df.collect()}

    assert metric_rows(queries.closed_window_event_counts(spark, tables)) == metric_rows(
        batch.windowed_event_counts(spark, tables))
    got = metric_rows(queries.closed_window_user_spend(spark, tables))
    want = metric_rows(batch.windowed_user_spend(spark, tables))
    assert set(got) == set(want) and all(_same(got[k], want[k]) for k in want)
    job = queries.windowed_metrics_job(spark, tables)
    assert job.count() == batch.windowed_metric_rows(spark, tables).count()
    got, want = metric_rows(job), metric_rows(batch.windowed_metric_rows(spark, tables))
    assert set(got) == set(want) and all(_same(got[k], want[k]) for k in want)


def test_no_record_is_late_whatever_the_order_of_files(spark, tables, tmp_path):
    """Each partition is a file and each file a micro-batch, so times jump back by days; then more input follows."""
    raw = spark.read.schema(ENVELOPE).parquet(os.path.join(tables, "event_messages.parquet"))
    src, out, state, marker = (str(tmp_path / name) for name in ("topic", "out", "state", "marker"))

    def replay():
        for _ in range(2):
            runner.run_all(jobs.closed_window_job(spark, src, out, state, marker, "events", max_files=1))
            jobs.end_input(spark, marker, src)
        runner.run_all(jobs.closed_window_job(spark, src, out, state, marker, "events", max_files=1))
        return Counter({r.metric_key: r.n for r in spark.read.parquet(out).groupBy("metric_key").agg(
            F.sum("metric_value").alias("n")).collect()})

    for part in range(3):
        raw.where(F.col("partition") == part).coalesce(1).write.mode("append").parquet(src)
    want = Counter({r.metric_key: r.n for r in batch.windowed_event_counts(spark, tables).groupBy("metric_key").agg(
        F.sum("metric_value").alias("n")).collect()})
    assert replay() == want
    raw.withColumn("offset", F.col("offset") + 10**9).withColumn("timestamp", F.expr("timestamp + INTERVAL 30 DAYS")) \
        .coalesce(1).write.mode("append").parquet(src)
    assert replay() == Counter({key: 2 * n for key, n in want.items()})


def _pad(s, n):
    return s + " " * max(0, n - len(s))


def test_trace_and_metrics_jobs(spark, tables):
    events = batch.event_count_changelog(spark, tables).collect()
    parsed = {(r.partition, r.offset): r for r in batch.parse_user_events(spark, tables).collect()}
    spend = batch.user_spend_changelog(spark, tables).collect()
    want = Counter()
    for r in parsed.values():
        want[f"[user-events]    user={_pad(r.user_id, 12)}  event={_pad(r.event_type, 10)}  ts={r.ts}"] += 1
    for r in events:
        want[f"  → Running count  event_type={_pad(r.event_type, 10)}  count={r['count']}"] += 1
    for r in spend:
        want[f"[user-activity]  user={_pad(r.user_id, 12)}  PURCHASE  amount=${r.amount:.2f}"] += 1
        want[f"  → Total spend    user={_pad(r.user_id, 12)}  total=${r.total_spend:.2f}"] += 1
    got = Counter(r.line for r in queries.running_trace_job(spark, tables).collect())
    assert got == want

    msgs = queries.running_metrics_job(spark, tables).collect()
    counts = Counter((m.event_type, m["count"]) for m in msgs if m.metric == "event_type_count")
    assert counts == Counter((r.event_type, r["count"]) for r in events)
    totals = Counter((m.user_id, m.total_spend) for m in msgs if m.metric == "user_total_spend")
    assert totals == Counter((r.user_id, round(r.total_spend, 2)) for r in spend)


def test_restart_resumes_without_reset(spark, tables, tmp_path):
    """Input arrives as three files over two runs sharing one checkpoint; the second run also sees
    the first run's file again."""
    raw = spark.read.schema(ENVELOPE).parquet(os.path.join(tables, "activity_messages.parquet"))
    ev_raw = spark.read.schema(ENVELOPE).parquet(os.path.join(tables, "event_messages.parquet"))
    src_a, src_e = str(tmp_path / "activity"), str(tmp_path / "events")
    for i in range(3):
        raw.where(F.col("offset") % 3 == i).write.parquet(f"{src_a}/part-{i}")
    for i in range(2):
        ev_raw.where(F.col("offset") % 3 == i).write.parquet(f"{src_e}/part-{i}")
    table, cp = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    runner.run_all(jobs.running_totals_job(spark, src_e, src_a, table, cp, max_files=1))
    ev_raw.where(F.col("offset") % 3 == 2).write.parquet(f"{src_e}/part-2")
    ev_raw.where(F.col("offset") % 3 == 0).write.parquet(f"{src_e}/part-3-again")
    runner.run_all(jobs.running_totals_job(spark, src_e, src_a, table, cp, max_files=1))
    got = {(r.metric, r.metric_key): r.metric_value for r in jobs.read_metric_table(spark, table).collect()}
    want = ({("event_type_count", k): float(v) for k, v in _rows(batch.running_event_counts(spark, tables))}
            | {("user_total_spend", k): v for k, v in _rows(batch.running_user_spend(spark, tables))})
    assert got == want
