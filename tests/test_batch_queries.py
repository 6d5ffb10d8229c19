"""Batch queries against the brute-force rules, on the small scale and on the odd tables."""

import math
import os
from collections import Counter

import pytest

import brute
from shopstream.plans import batch

SCALES = ["sf0.001", "odd"]


def _rows(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


def _same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    events = brute.read_records(os.path.join(d, "event_messages.parquet"))
    activity = brute.read_records(os.path.join(d, "activity_messages.parquet"))
    return d, events, activity


def test_read_topics(spark, case):
    d, events, activity = case
    got = set(_rows(batch.read_event_topic(spark, d)))
    want = {(p, o, k, v, ts) for (p, o), (k, v, ts) in events.items()}
    assert got == want
    assert batch.read_activity_topic(spark, d).count() == len(activity)


def test_typed_tables(spark, case):
    d, events, activity = case
    got = Counter(_rows(batch.user_events_table(spark, d)))
    want = Counter((p, o) + t for (p, o), (_, v, _) in events.items() if (t := brute.typed_event(v)))
    assert got == want
    got = Counter((r.partition, r.offset, r.activity_id, r.activity_type, r.user_id, r.timestamp,
                   None if r.details is None else (r.details.product, r.details.price, r.details.quantity))
                  for r in batch.user_activity_table(spark, d).collect())
    want = Counter((p, o) + t for (p, o), (_, v, _) in activity.items() if (t := brute.typed_activity(v)))
    assert got == want


def test_sql_finds_the_typed_tables(spark, case):
    d, events, _ = case
    batch.user_events_table(spark, d)
    batch.user_activity_table(spark, d)
    want = sum(brute.typed_event(v) is not None for _, v, _ in events.values())
    assert spark.sql("SELECT count(*) FROM user_events").first()[0] == want
    assert "details" in spark.table("user_activity").columns


def test_parsers_and_quarantine(spark, case):
    d, events, activity = case
    parsed = {(p, o): brute.parse_event(v, ts) for (p, o), (_, v, ts) in events.items()}
    got = set(_rows(batch.parse_user_events(spark, d)))
    assert got == {k + r[1:] for k, r in parsed.items()}
    got = set(_rows(batch.quarantine_event_messages(spark, d)))
    assert got == {k + (r[0], events[k][1]) for k, r in parsed.items() if r[0]}

    parsed_a = {(p, o): brute.parse_activity(v) for (p, o), (_, v, _) in activity.items()}
    got = {(r.partition, r.offset): (r.user_id, r.activity_type, r.amount)
           for r in batch.parse_user_activity(spark, d).collect()}
    assert got == {k: r[1:] for k, r in parsed_a.items()}
    got = set(_rows(batch.quarantine_activity_messages(spark, d)))
    assert got == {k + (r[0], activity[k][1]) for k, r in parsed_a.items() if r[0]}
    got = set(_rows(batch.purchases(spark, d)))
    assert got == {k + (r[1], r[3]) for k, r in parsed_a.items() if r[2] == "purchase"}

    outcomes = Counter(("user-events", r[0] or "ok") for r in parsed.values())
    outcomes.update(("user-activity", r[0] or "ok") for r in parsed_a.values())
    got = {(r.topic, r.outcome): r.records for r in batch.parse_outcome_counts(spark, d).collect()}
    assert got == dict(outcomes)


def test_running_totals_and_changelogs(spark, case):
    d, events, activity = case
    parsed = {k: brute.parse_event(v, ts) for k, (_, v, ts) in events.items()}
    counts = Counter(r[2] for r in parsed.values())
    assert dict(_rows(batch.running_event_counts(spark, d))) == dict(counts)
    changes = Counter(_rows(batch.event_count_changelog(spark, d)))
    assert changes == Counter((t, i) for t, n in counts.items() for i in range(1, n + 1))

    buys = sorted((k, r[1], r[3]) for k, r in ((k, brute.parse_activity(v)) for k, (_, v, _) in activity.items())
                  if r[2] == "purchase")
    per_user = brute.grouped((u, a) for _, u, a in buys)
    got = dict(_rows(batch.running_user_spend(spark, d)))
    assert set(got) == set(per_user)
    assert all(_same_float(got[u], brute.exact_total(v)) for u, v in per_user.items())

    so_far = brute.grouped([])
    want = {}
    for k, u, a in buys:
        so_far[u].append(a)
        want[k] = (u, a, brute.exact_total(so_far[u]))
    got = {(r.partition, r.offset): (r.user_id, r.amount, r.total_spend)
           for r in batch.user_spend_changelog(spark, d).collect()}
    assert got == want


def test_windows(spark, case):
    d, events, activity = case
    for width, fn in [(10, batch.windowed_event_counts), (86400, batch.windowed_event_counts_1d)]:
        want = Counter()
        for (_, v, ts) in events.values():
            t = brute.typed_event(v)
            if t:
                want[(t[1], brute.window_end(ts, width))] += 1
        got = {(r.metric_key, r.updated_at): r.metric_value for r in fn(spark, d).collect()}
        assert got == {k: float(n) for k, n in want.items()}
    for width, fn in [(10, batch.windowed_user_spend), (86400, batch.windowed_user_spend_1d)]:
        groups = brute.grouped([])
        for (_, v, ts) in activity.values():
            t = brute.typed_activity(v)
            if t and t[1] == "purchase":
                det = t[4]
                amt = None if det is None or det[1] is None or det[2] is None else det[1] * float(det[2])
                groups[(t[2], brute.window_end(ts, width))].append(amt)
        got = {(r.metric_key, r.updated_at): r.metric_value for r in fn(spark, d).collect()}
        assert set(got) == set(groups)
        assert all(_same_float(got[k], brute.exact_total(v)) for k, v in groups.items())


def test_reconciliations(spark, case):
    d, events, activity = case
    parsed = Counter(brute.parse_event(v, ts)[2] for (_, v, ts) in events.values())
    typed = Counter(t[1] for (_, v, _) in events.values() if (t := brute.typed_event(v)))
    got = {r.event_type: (r.parsed_count, r.typed_count) for r in batch.event_count_reconciliation(spark, d).collect()}
    assert got == {k: (parsed.get(k, 0), typed.get(k, 0)) for k in set(parsed) | set(typed)}


def test_defaulted_windows_and_spend_paths(spark, case):
    d, events, activity = case
    want = Counter((brute.parse_event(v, ts)[2], brute.window_end(ts, 10)) for (_, v, ts) in events.values())
    got = {(r.metric_key, r.updated_at): r.metric_value for r in batch.windowed_event_counts_with_errors(spark, d).collect()}
    assert got == {k: float(n) for k, n in want.items()}

    parsed = {k: (brute.parse_activity(v), ts) for k, (_, v, ts) in activity.items()}
    groups = brute.grouped(((r[1], brute.window_end(ts, 10)), r[3]) for r, ts in parsed.values() if r[2] == "purchase")
    got = {(r.metric_key, r.updated_at): r.metric_value for r in batch.windowed_user_spend_defaulted(spark, d).collect()}
    assert set(got) == set(groups) and all(_same_float(got[k], brute.exact_total(v)) for k, v in groups.items())

    parsed_spend = brute.grouped((r[1], r[3]) for r, _ in parsed.values() if r[2] == "purchase")
    typed_spend = brute.grouped([])
    for (_, v, _) in activity.values():
        t = brute.typed_activity(v)
        if t and t[1] == "purchase":
            det = t[4]
            typed_spend[t[2]].append(None if det is None or det[1] is None or det[2] is None
                                     else det[1] * float(det[2]))
    got = {r.user_id: (r.parsed_spend, r.typed_spend, r.gap) for r in batch.spend_path_reconciliation(spark, d).collect()}
    assert set(got) == set(parsed_spend) | set(typed_spend)
    for user, (p, t, gap) in got.items():
        wp = brute.exact_total(parsed_spend[user]) if user in parsed_spend else None
        wt = brute.exact_total(typed_spend[user]) if user in typed_spend else None
        assert _same_float(p, wp) and _same_float(t, wt)
        assert _same_float(gap, (wp or 0.0) - (wt or 0.0))


def test_late_record_report(spark, case):
    d, events, activity = case
    want = set()
    for topic, recs in (("user-events", events), ("user-activity", activity)):
        latest = {}
        for (p, o) in sorted(recs):
            ts = recs[(p, o)][2]
            if p in latest and latest[p] > ts:
                want.add((topic, p, o, ts, latest[p], (latest[p] - ts).total_seconds()))
            latest[p] = max(latest.get(p, ts), ts)
    got = set(_rows(batch.late_record_report(spark, d)))
    assert {g[:5] for g in got} == {w[:5] for w in want}
    assert all(abs(g[5] - w) < 1e-6 for g in got for w in [dict(((x[:3]), x[5]) for x in want)[g[:3]]])
