"""Brute-force, single-process versions of the parsing and metric rules, for checking the Spark jobs.

Everything here works record by record on Python objects with the standard ``json`` module, so it
shares no code and no technique with the library.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import pyarrow.parquet as pq


def _reject_constant(token):
    raise ValueError(f"non-standard token {token}")


def load_object(text):
    """The decoded object if ``text`` is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def read_records(path):
    """Distinct records of a topic dump: {(partition, offset): (key, value, timestamp)}."""
    table = pq.read_table(path).to_pylist()
    out = {}
    for r in table:
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", errors="replace")
        value = None if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
        ts = r["timestamp"]
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        out[(r["partition"], r["offset"])] = (key, value, ts.astimezone(timezone.utc).replace(tzinfo=None))
    return out


def text_of(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def clock_text(ts: datetime) -> str:
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f")


def parse_event(value, ts):
    """(reason, user_id, event_type, ts_text) by the defaulting rule."""
    clock = clock_text(ts)
    obj = load_object(value)
    if obj is None:
        return ("malformed", "unknown", "parse_error", clock)
    for f in ("user_id", "event_type"):
        if f in obj and not isinstance(obj[f], str):
            return ("bad_field", "unknown", "parse_error", clock)
    if "timestamp" not in obj:
        t = clock
    elif obj["timestamp"] is None:
        t = None
    elif isinstance(obj["timestamp"], str):
        t = obj["timestamp"]
    else:
        t = json.dumps(obj["timestamp"], separators=(",", ":"))
    return (None, obj.get("user_id", "unknown"), obj.get("event_type", "unknown"), t)


def _factor(v, default):
    if v is _ABSENT:
        return default
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    raise TypeError("not a number")


_ABSENT = object()


def parse_activity(value):
    """(reason, user_id, activity_type, amount) by the defaulting rule."""
    obj = load_object(value)
    if obj is None:
        return ("malformed", "unknown", "parse_error", 0.0)
    for f in ("user_id", "activity_type"):
        if f in obj and not isinstance(obj[f], str):
            return ("bad_field", "unknown", "parse_error", 0.0)
    amount = 0.0
    if obj.get("activity_type") == "purchase" and "details" in obj:
        d = obj["details"]
        if not isinstance(d, dict):
            return ("bad_details", "unknown", "parse_error", 0.0)
        try:
            amount = _factor(d.get("price", _ABSENT), 0.0) * _factor(d.get("quantity", _ABSENT), 1.0)
        except (TypeError, OverflowError):
            return ("bad_details", "unknown", "parse_error", 0.0)
        if not math.isfinite(amount):
            return ("bad_details", "unknown", "parse_error", 0.0)
    return (None, obj.get("user_id", "unknown"), obj.get("activity_type", "unknown"), amount)


def typed_event(value):
    obj = load_object(value)
    if obj is None:
        return None
    return tuple(text_of(obj.get(f)) for f in ("event_id", "event_type", "user_id", "timestamp", "session_id"))


def typed_activity(value):
    obj = load_object(value)
    if obj is None:
        return None
    base = tuple(text_of(obj.get(f)) for f in ("activity_id", "activity_type", "user_id", "timestamp"))
    d = obj.get("details")
    if not isinstance(d, dict):
        return base + (None,)
    price = d.get("price")
    price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
    q = d.get("quantity")
    q = q if isinstance(q, int) and not isinstance(q, bool) and -2 ** 31 <= q < 2 ** 31 else None
    return base + ((text_of(d.get("product")), price, q),)


def exact_total(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals) or (float("inf") in vals and float("-inf") in vals):
        return float("nan")
    if float("inf") in vals:
        return float("inf")
    if float("-inf") in vals:
        return float("-inf")
    total = sum((Fraction(v) for v in vals), Fraction(0))
    try:
        return float(total)
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def window_end(ts: datetime, seconds: int) -> datetime:
    epoch = datetime(1970, 1, 1)
    micros = (ts - epoch) // __import__("datetime").timedelta(microseconds=1)
    step = seconds * 1_000_000
    start = (micros // step) * step
    return epoch + __import__("datetime").timedelta(microseconds=start + step)


def grouped(pairs):
    out = defaultdict(list)
    for k, v in pairs:
        out[k].append(v)
    return out
