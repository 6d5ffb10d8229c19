"""Visits, page flows, baskets, carts, searches, retention, field profile and the delivery audit against plain Python."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import median

import brute
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstream.operators import profile
from shopstream.plans import batch
from shopstream.streaming import jobs, queries, runner


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def actions(tables):
    """(time, partition, offset, type, user, product, price, quantity, amount, query) in time order."""
    found = []
    for (p, o), (_, value, at) in brute.read_records(f"{tables}/activity_messages.parquet").items():
        if row := brute.typed_activity(value):
            product, price, quantity = row[4] or (None, None, None)
            amount = None if price is None or quantity is None else price * quantity
            details = brute.load_object(value).get("details")
            query = brute.text_of(details.get("query")) if isinstance(details, dict) else None
            found.append((at, p, o, row[1], row[2], product, price, quantity, amount, query))
    return sorted(found, key=lambda r: r[:3])


def _same(got, want):
    assert {k: repr(v) for k, v in got.items()} == {k: repr(v) for k, v in want.items()}


def test_spend_by_product(spark, tables, actions):
    want = brute.grouped(((r[5], r[0].date()), r[8]) for r in actions if r[3] == "purchase")
    rows = batch.user_spend_by_product(spark, tables).collect()
    assert len(rows) == len(want)
    _same({(r.product, r.day): r.total_spend for r in rows}, {k: brute.exact_total(v) for k, v in want.items()})


def test_search_revenue(spark, tables, actions):
    searches, credited, latest = Counter(), defaultdict(list), {}
    for _, _, _, kind, user, _, _, _, amount, query in actions:
        if kind == "search" and query is not None:
            searches[query] += 1
            latest[user] = query
        elif kind == "purchase":
            credited[None if user is None else latest.get(user)].append(amount)
    want = {q: (searches[q], len(credited[q]), brute.exact_total(credited[q])) for q in {*searches, *credited}}
    rows = batch.search_revenue(spark, tables).collect()
    assert len(rows) == len(want)
    _same({r.query: (r.searches, r.purchases, r.total_spend) for r in rows}, want)


@pytest.fixture(scope="module")
def visits(tables, actions):
    """Each visit as (user, steps): time, partition, offset, topic, page viewed, bought, product, amount."""
    steps = defaultdict(list)
    for at, p, o, kind, user, product, _, _, amount, _ in actions:
        steps[user].append((at, p, o, "activity", None, kind == "purchase", product, amount))
    for (p, o), (_, value, at) in brute.read_records(f"{tables}/event_messages.parquet").items():
        if row := brute.typed_event(value):
            metadata = brute.load_object(value).get("metadata")
            page = brute.text_of(metadata.get("page")) if row[1] == "page_view" and isinstance(metadata, dict) else None
            steps[row[2]].append((at, p, o, "event", page, False, None, None))
    steps.pop(None, None)
    found = []
    for user, rows in steps.items():
        last = None
        for row in sorted(rows, key=lambda r: r[:3]):
            if last is None or row[0] - last > timedelta(minutes=30):
                found.append((user, []))
            found[-1][1].append(row)
            last = row[0]
    return found


def test_user_visits(spark, tables, visits):
    want = {}
    for user, v in visits:
        kinds = Counter(r[3] for r in v)
        want[user, v[0][0]] = (v[-1][0], kinds["event"], kinds["activity"], sum(r[5] for r in v),
                               brute.exact_total([r[7] for r in v if r[5]]))
    rows = batch.user_visits(spark, tables).collect()
    assert len(rows) == len(want)
    _same({(r.user_id, r.visit_start): (r.visit_end, r.events, r.activities, r.purchases, r.spend) for r in rows}, want)


def test_page_flows(spark, tables, visits):
    want = Counter()
    for _, v in visits:
        pages = [r[4] for r in v if r[4] is not None]
        if pages:
            want.update(zip([None, *pages], [*pages, None]))
    rows = batch.page_flows(spark, tables).collect()
    assert want and {(r.from_page, r.to_page): r.moves for r in rows} == want and len(rows) == len(want)


def _pairs(baskets):
    each = Counter(p for b in baskets for p in b)
    both = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    return {(a, b, n, each[a], each[b]) for (a, b), n in both.items() if n > 1}


def test_bought_together(spark, tables, visits):
    want = _pairs([{r[6] for r in v if r[5] and r[6] is not None} for _, v in visits])
    rows = batch.bought_together(spark, tables).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_cart_conversion(spark, tables, actions):
    carts, outcomes = defaultdict(list), defaultdict(list)
    for at, _, _, kind, user, product, *_ in actions:
        if kind in jobs.CART_STEPS and user is not None and product is not None:
            if kind == "add_to_cart":
                carts[user, product].append(at)
            else:
                outcomes[product] += [(kind, (at - added) / timedelta(minutes=1)) for added in carts.pop((user, product), [])]
    for (_, product), added in carts.items():
        outcomes[product] += [("open", None)] * len(added)
    want = {}
    for product, ends in outcomes.items():
        if ends:
            n, waits = Counter(kind for kind, _ in ends), [w for kind, w in ends if kind == "purchase"]
            want[product] = (len(ends), n["purchase"], n["remove_from_cart"], n["open"], median(waits) if waits else None)
    rows = {r.product: tuple(r)[1:] for r in batch.cart_conversion(spark, tables).collect()}
    assert {k: v[:4] for k, v in rows.items()} == {k: v[:4] for k, v in want.items()}
    assert {k: v[4] for k, v in rows.items()} == pytest.approx({k: v[4] for k, v in want.items()})


def test_user_retention(spark, tables):
    days = defaultdict(set)
    for name, typed in (("event", brute.typed_event), ("activity", brute.typed_activity)):
        for _, value, at in brute.read_records(f"{tables}/{name}_messages.parquet").values():
            if (row := typed(value)) and row[2] is not None:
                days[row[2]].add(at.date())
    users = Counter(min(d) for d in days.values())
    active = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    rows = batch.user_retention(spark, tables).collect()
    assert {tuple(r) for r in rows} == {(first, later, users[first], n) for (first, later), n in active.items()}
    assert len(rows) == len(active)


JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _walk(members, above=""):
    for name, value in members.items():
        yield above + name, JSON_TYPES[type(value)]
        if isinstance(value, dict):
            yield from _walk(value, f"{above}{name}.")


def _profile(messages):
    seen = defaultdict(list)
    for topic, value, at in messages:
        for field in set(_walk(brute.load_object(value) or {})):
            seen[topic, *field].append(at)
    return {(*k, len(v), min(v), max(v)) for k, v in seen.items()}


def test_message_field_profile(spark, tables):
    messages = []
    for name in ("event_messages", "activity_messages"):
        topics = {(r["partition"], r["offset"]): r["topic"] for r in pq.read_table(f"{tables}/{name}.parquet").to_pylist()}
        messages += [(topics[k], value, at) for k, (_, value, at) in brute.read_records(f"{tables}/{name}.parquet").items()]
    rows = batch.message_field_profile(spark, tables).collect()
    assert {tuple(r) for r in rows} == _profile(messages)


def test_fields_of_odd_messages(spark):
    """Made-up messages: equal names by different ways, names twice, empty names, deep objects and huge numbers."""
    values = ['{"a.b": 1, "a": {"b": 2, "": {"": null}}}', '{"a": 1, "a": "x"}', '{"n": %s, "l": [{"inside": 1}]}' % ("9" * 30),
              '{"A": true, "a ": 1e5}', "[1]", "{} {}", "", None, "{}", '{"d":' * 40 + "{}" + "}" * 40, json.dumps({"\u00e9": {"e\u0301": []}})]
    at = datetime(2026, 1, 1)
    rows = spark.createDataFrame([("t", 0, i, v, at) for i, v in enumerate(values)] * 2,
                                 "topic STRING, partition INT, offset BIGINT, value STRING, at TIMESTAMP")
    got = profile.field_profile(rows, "at").collect()
    assert {tuple(r) for r in got} == _profile([("t", v, at) for v in values]) and len(got) == len({tuple(r) for r in got})


def _open_carts(actions):
    latest = {(r[4], r[5]): r for r in actions if r[3] in jobs.CART_STEPS and r[4] is not None and r[5] is not None}
    return {k: (r[0], r[6], r[7]) for k, r in latest.items() if r[3] == "add_to_cart"}


def test_open_carts(spark, tables, actions):
    rows = queries.open_carts(spark, tables).collect()
    _same({(r.user_id, r.product): (r.added_at, r.price, r.quantity) for r in rows}, _open_carts(actions))


def test_open_carts_over_several_batches_and_a_stop(spark, tables, actions, tmp_path):
    records, topic = spark.read.parquet(f"{tables}/activity_messages.parquet"), str(tmp_path / "topic")
    for part in (2, 0, 1):  # later records come first
        records.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(topic)
        runner.run_all(jobs.open_carts_job(spark, topic, str(tmp_path / "table"), str(tmp_path / "checkpoint"), 1))
    rows = jobs.read_open_carts(spark, str(tmp_path / "table")).collect()
    _same({(r.user_id, r.product): (r.added_at, r.price, r.quantity) for r in rows}, _open_carts(actions))


def test_delivery_audit(spark, tables):
    want = {}
    for name in ("event_messages", "activity_messages"):
        reads, messages = defaultdict(Counter), defaultdict(dict)
        for r in pq.read_table(f"{tables}/{name}.parquet").to_pylist():
            reads[r["topic"], r["partition"]][r["offset"]] += 1
            messages[r["topic"], r["partition"]][r["offset"]] = (r["key"], r["value"], r["timestamp"])
        for part, n in reads.items():
            low, high = min(n), max(n)
            want[part] = (len(n), sum(n.values()) - len(n), len(n) - len(set(messages[part].values())),
                          high - low + 1 - len(n), low, high)
    rows = batch.topic_delivery_audit(spark, tables).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want
