"""Traffic alerts and the pseudonymised export against plain Python."""

import os
from collections import Counter
from datetime import datetime, timedelta

import brute
import pytest
from shopstream.streaming import alerts, queries, runner


def _alerts(records):
    """{(type, minute): (count, usual)} from (type, time) pairs."""
    counts = Counter((kind, at.replace(second=0, microsecond=0)) for kind, at in records)
    ready = min(m for _, m in counts) + timedelta(minutes=60)
    found = {}
    for (kind, minute), n in counts.items():
        past = sum(counts[kind, minute - timedelta(minutes=k)] for k in range(1, 61))
        if minute >= ready and n >= 10 and n * 60 > 3 * past:
            found[kind, minute] = (n, past / 60)
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_alerts_of_a_topic(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    records = brute.read_records(f"{folder}/event_messages.parquet").values()
    want = _alerts([(brute.parse_event(value, at)[2], at) for _, value, at in records])
    assert {(r.event_type, r.minute): (r["count"], r.usual) for r in queries.traffic_alerts(spark, folder).collect()} == want


def test_late_records_correct_alerts(spark, tmp_path):
    """Made-up events over several runs: alerts come, change and go as late records arrive, some read twice."""
    start = datetime(2026, 1, 1, 12)
    burst = lambda kind, minute, n: [(kind, start + timedelta(minutes=minute, seconds=i % 60)) for i in range(n)]
    parts = [burst("login", 30, 12) + burst("logout", 90, 40) + burst("logout", 95, 10) + burst("login", 200, 9),
             burst("login", 200, 3) + burst("logout", 45, 800),   # one more alert, one withdrawn
             burst("login", -31, 1), burst("logout", 91, 90) + burst("login", 150, 50)]  # an earlier start allows more
    topic, table, seen, offset = str(tmp_path / "topic"), str(tmp_path / "table"), [], 0
    sizes = []
    for part in parts:
        rows = [("t", 0, offset + i, b"", f'{{"event_type": "{kind}"}}'.encode(), at) for i, (kind, at) in enumerate(part)]
        offset += len(rows)
        frame = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP")
        frame.union(frame.limit(5)).coalesce(1).write.mode("append").parquet(topic)
        runner.run_all(alerts.traffic_alerts_job(spark, topic, table, str(tmp_path / "checkpoint"), buckets=2))
        seen += part
        got = {(r.event_type, r.minute): (r["count"], r.usual) for r in alerts.read_alerts(spark, table).collect()}
        assert got == _alerts(seen)
        sizes.append(set(got))
    assert sizes[0] - sizes[1] and sizes[1] - sizes[0] and sizes[2] - sizes[1]
