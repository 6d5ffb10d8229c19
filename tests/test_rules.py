"""Parsing and metric rules on small, hand-made records (odd ones included)."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopstream.operators import changelog, metrics, parsing
from shopstream.sources.topics import distinct_records

AT = datetime(2026, 3, 2, 8, 0, 1, 500000)
CLOCK = "2026-03-02T08:00:01.500000"


def records(spark, values, topic="user-events", times=None):
    rows = [(topic, 0, i, None, v, (times[i] if times else AT)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, "
                                       "timestamp timestamp")


# Made-up messages for the test, many deliberately broken: (text, parsed row, typed row).
EVENTS = [
    ('{"user_id":"u","event_type":"login","timestamp":"t"}', (None, "u", "login", "t"), ("u", "login", "t")),
    ("{}", (None, "unknown", "unknown", CLOCK), (None, None, None)),
    ('{"user_id":"u"', ("malformed", "unknown", "parse_error", CLOCK), None),
    ('[{"user_id":"u"}]', ("malformed", "unknown", "parse_error", CLOCK), None),
    ("null", ("malformed", "unknown", "parse_error", CLOCK), None),
    ("", ("malformed", "unknown", "parse_error", CLOCK), None),
    ('{"user_id":"u"} x', ("malformed", "unknown", "parse_error", CLOCK), None),
    ('{"user_id":"u"}] x', ("malformed", "unknown", "parse_error", CLOCK), None),
    ('{"user_id":"u"}} x', ("malformed", "unknown", "parse_error", CLOCK), None),
    ('{"user_id":"u"}, {"b": 1}', ("malformed", "unknown", "parse_error", CLOCK), None),
    ("{'user_id':'u'}", ("malformed", "unknown", "parse_error", CLOCK), None),
    ('{"user_id":"a","user_id":"b"}', (None, "b", "unknown", CLOCK), ("b", None, None)),
    ('{"user_id":null}', ("bad_field", "unknown", "parse_error", CLOCK), (None, None, None)),
    ('{"user_id":7}', ("bad_field", "unknown", "parse_error", CLOCK), ("7", None, None)),
    ('{"user_id":"u","timestamp":null}', (None, "u", "unknown", None), ("u", None, None)),
    ('{"user_id":" Ué ","event_type":"Login","timestamp":1772409600}', (None, " Ué ", "Login", "1772409600"),
     (" Ué ", "Login", "1772409600")),
    ('{"user_id":"u","v":NaN}', ("malformed", "unknown", "parse_error", CLOCK), None),
    ('\t{"user_id":"u"}\n', (None, "u", "unknown", CLOCK), ("u", None, None)),
    (None, ("malformed", "unknown", "parse_error", CLOCK), None),
]


def test_event_rules(spark):
    recs = records(spark, [v for v, _, _ in EVENTS])
    parsed = {r.offset: (r.reason, r.user_id, r.event_type, r.ts)
              for r in parsing.classify_user_events(recs).collect()}
    typed = {r.offset: (r.user_id, r.event_type, r.timestamp)
             for r in parsing.well_formed_only(parsing.typed_user_events(recs)).collect()}
    for i, (_, want_parsed, want_typed) in enumerate(EVENTS):
        assert parsed[i] == want_parsed, EVENTS[i][0]
        assert typed.get(i) == want_typed, EVENTS[i][0]


def purchase(details):
    body = '{"user_id":"u","activity_type":"purchase"' + ("" if details is None else f',"details":{details}') + "}"
    return body


# Made-up activity messages for the test: (text, (reason, amount), typed line amount).
ACTIVITY = [
    (purchase('{"price":12.5,"quantity":2}'), (None, 25.0), 25.0),
    (purchase('{"price":12.5}'), (None, 12.5), None),
    (purchase('{"quantity":2}'), (None, 0.0), None),
    (purchase(None), (None, 0.0), None),
    (purchase("null"), ("bad_details", 0.0), None),
    (purchase('{"price":null,"quantity":2}'), ("bad_details", 0.0), None),
    (purchase("[1]"), ("bad_details", 0.0), None),
    (purchase('{"price":12.5,"quantity":1.5}'), (None, 18.75), None),
    (purchase('{"price":12.5,"quantity":-1}'), (None, -12.5), -12.5),
    (purchase('{"price":12.5,"quantity":true}'), (None, 12.5), None),
    (purchase('{"price":"12.5","quantity":2}'), ("bad_details", 0.0), None),
    (purchase('{"price":NaN,"quantity":2}'), ("malformed", 0.0), "dropped"),
    (purchase('{"price":1e400,"quantity":1}'), ("bad_details", 0.0), float("inf")),
    (purchase('{"price":1e300,"quantity":1e10}'), ("bad_details", 0.0), None),
    ('{"user_id":"u","activity_type":"add_to_cart","details":{"price":12.5,"quantity":2}}', (None, 0.0), "other"),
    ('{"user_id":"u","activity_type":"click","details":null}', (None, 0.0), "other"),
    ('{"user_id":"u","activity_type":" purchase","details":[1]}', (None, 0.0), "other"),
    ('{"activity_type":"purchase","details":{"price":2.5}}', (None, 2.5), None),
]


def test_activity_rules(spark):
    recs = records(spark, [v for v, _, _ in ACTIVITY], topic="user-activity")
    parsed = {r.offset: (r.reason, r.amount) for r in parsing.classify_user_activity(recs).collect()}
    lines = {r.offset: r.amount for r in parsing.purchase_lines(recs).collect()}
    typed = {r.offset for r in parsing.well_formed_only(parsing.typed_user_activity(recs)).collect()}
    for i, (text, want, line) in enumerate(ACTIVITY):
        assert parsed[i] == want, text
        if line == "dropped":
            assert i not in typed and i not in lines
        elif line == "other":
            assert i in typed and i not in lines
        else:
            assert lines[i] == line, text
    user = {r.offset: r.user_id for r in parsing.classify_user_activity(recs).collect()}
    assert user[len(ACTIVITY) - 1] == "unknown"


# The hand-computed sequence: a window boundary, an empty window, a cart row, and a purchase
# without a quantity, where the defaulting and typed paths disagree.
SEQUENCE = [
    (datetime(2026, 3, 2, 8, 0, 1), "user_1", "purchase", 10.25, 2),
    (datetime(2026, 3, 2, 8, 0, 4), "user_2", "add_to_cart", 99.00, 1),
    (datetime(2026, 3, 2, 8, 0, 9, 999000), "user_1", "purchase", 4.50, 1),
    (datetime(2026, 3, 2, 8, 0, 10), "user_1", "purchase", 1.25, 4),
    (datetime(2026, 3, 2, 8, 0, 12), "user_2", "purchase", 7.00, None),
    (datetime(2026, 3, 2, 8, 0, 35), "user_2", "purchase", 3.00, 3),
]


@pytest.fixture(scope="module")
def sequence(spark):
    values = []
    for _, user, kind, price, qty in SEQUENCE:
        det = {"price": price} if qty is None else {"price": price, "quantity": qty}
        values.append(json.dumps({"user_id": user, "activity_type": kind, "event_type": kind, "details": det}))
    return records(spark, values, topic="user-activity", times=[t for t, *_ in SEQUENCE])


def test_running_totals_and_changelogs(spark, sequence):
    events = distinct_records(parsing.classify_user_events(sequence))
    assert dict((r.event_type, r["count"]) for r in metrics.running_event_counts(events).collect()) == {
        "purchase": 5, "add_to_cart": 1}
    counts = changelog.running_count_changelog(events.select("partition", "offset", "event_type"), "event_type",
                                               ["partition", "offset"], "count")
    assert sorted((r.event_type, r["count"]) for r in counts.collect()) == [
        ("add_to_cart", 1)] + [("purchase", i) for i in range(1, 6)]

    buys = parsing.purchases_of(distinct_records(parsing.classify_user_activity(sequence)))
    assert dict((r.user_id, r.total_spend) for r in metrics.running_user_spend(buys).collect()) == {
        "user_1": 30.0, "user_2": 16.0}
    totals = changelog.running_sum_changelog(buys.select("partition", "offset", "user_id", "amount"), "user_id",
                                             ["partition", "offset"], "amount", "total_spend")
    assert sorted((r.user_id, r.total_spend) for r in totals.collect()) == [
        ("user_1", 20.5), ("user_1", 25.0), ("user_1", 30.0), ("user_2", 7.0), ("user_2", 16.0)]


def test_windows(spark, sequence):
    typed = parsing.well_formed_only(distinct_records(parsing.typed_user_activity(
        sequence.withColumn("arrived_at", F.col("timestamp")), keep=["arrived_at"])))
    counts = metrics.windowed_event_counts(typed.withColumn("event_type", F.col("activity_type")), "arrived_at")
    assert sorted((r.metric_key, r.metric_value, r.updated_at.second) for r in counts.collect()) == [
        ("add_to_cart", 1.0, 10), ("purchase", 1.0, 40), ("purchase", 2.0, 10), ("purchase", 2.0, 20)]
    lines = parsing.purchase_lines(sequence.withColumn("arrived_at", F.col("timestamp")), keep=["arrived_at"])
    spend = metrics.windowed_user_spend(lines, "arrived_at")
    got = sorted(((r.metric_key, r.updated_at.second), r.metric_value) for r in spend.collect())
    assert got == [(("user_1", 10), 25.0), (("user_1", 20), 5.0), (("user_2", 20), None), (("user_2", 40), 9.0)]
