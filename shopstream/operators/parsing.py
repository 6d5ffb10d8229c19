"""Typed tables, the defaulting parsers and the quarantine rules.

Two readings of the same messages exist side by side:

* the **typed tables** declare a fixed schema, keep only well-formed JSON objects and never apply
  defaults: a field that is missing, null, or of a type that does not fit becomes NULL;
* the **defaulting parsers** give one row per record: missing fields get defaults (``unknown``,
  the arrival clock, a zero amount), and a record they cannot use becomes a ``parse_error`` row.

Every function here is a per-record projection (no shuffle), so it works on batch and streaming
DataFrames alike. Input rows are decoded records (``topic, partition, offset, key, value,
timestamp``); copies of a record are removed later, after the rows have been narrowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.formats import iso_micros
from ..schemas import DETAILS, USER_ACTIVITY_FIELDS, USER_EVENTS_FIELDS
from ..sources.topics import distinct_records

ID_COLUMNS = ["topic", "partition", "offset"]

MALFORMED = "malformed"
BAD_FIELD = "bad_field"
BAD_DETAILS = "bad_details"

UNKNOWN = "unknown"
PARSE_ERROR = "parse_error"
PURCHASE = "purchase"
PAGE_VIEW = "page_view"


def _with_document(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Keep the record ids (and ``extra`` columns) and add ``_doc``, the object or NULL."""
    return records.select(*ID_COLUMNS, *(extra or []), J.json_object(F.col("value")).alias("_doc"))


WELL_FORMED = "well_formed"


def typed_user_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed session events: ids (plus ``keep``), the five text fields and ``well_formed``.

    Rows of malformed records stay, with NULL fields and ``well_formed = false``, so that callers
    drop them after removing copies. A filter on the parse result placed here would be pushed
    below the projection and parse every value a second time.
    """
    keep = keep or []
    docs = _with_document(records, keep)
    return docs.select(*ID_COLUMNS, *keep, *[J.as_text(J.field(F.col("_doc"), f)).alias(f)
                                             for f in USER_EVENTS_FIELDS],
                       F.col("_doc").isNotNull().alias(WELL_FORMED))


def _details(doc) -> F.Column:
    d = J.field(doc, "details")
    price = J.field(d, "price")
    quantity = J.field(d, "quantity")
    pk, qk = J.kind(price), J.kind(quantity)
    q_long = F.try_variant_get(quantity, "$", "bigint")
    q_int = F.when(J.is_integer(qk) & q_long.between(-2 ** 31, 2 ** 31 - 1), q_long.cast("int"))
    struct = F.struct(
        J.as_text(J.field(d, "product")).alias("product"),
        F.when(J.is_number(pk), F.try_variant_get(price, "$", "double")).alias("price"),
        q_int.alias("quantity"),
    )
    return F.when(J.is_object(J.kind(d)), struct).cast(DETAILS)


def typed_user_activity(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed activity with ``details<product, price, quantity>`` and ``well_formed`` (see above)."""
    keep = keep or []
    docs = _with_document(records, keep)
    doc = F.col("_doc")
    return docs.select(*ID_COLUMNS, *keep, *[J.as_text(J.field(doc, f)).alias(f) for f in USER_ACTIVITY_FIELDS],
                       _details(doc).alias("details"), doc.isNotNull().alias(WELL_FORMED))


def shopping_actions(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed activity, flat: product, price, quantity, their ``amount`` and the ``query`` of searches."""
    keep = keep or []
    doc, details = F.col("_doc"), J.field(F.col("_doc"), "details")
    query = F.when(J.is_object(J.kind(details)), J.as_text(J.field(details, "query")))
    rows = _with_document(records, keep).select(
        *ID_COLUMNS, *keep, *[J.as_text(J.field(doc, f)).alias(f) for f in ("user_id", "activity_type")],
        _details(doc).alias("details"), query.alias("query"), doc.isNotNull().alias(WELL_FORMED))
    return rows.select(*ID_COLUMNS, *keep, "user_id", "activity_type", "details.product", "details.price",
                       "details.quantity", line_amount().alias("amount"), "query", WELL_FORMED)


def browsing_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed session events with their user and, for page views, the ``page``; other events have a NULL page."""
    keep = keep or []
    doc, metadata = F.col("_doc"), J.field(F.col("_doc"), "metadata")
    viewed = (J.as_text(J.field(doc, "event_type")) == PAGE_VIEW) & J.is_object(J.kind(metadata))
    return _with_document(records, keep).select(
        *ID_COLUMNS, *keep, J.as_text(J.field(doc, "user_id")).alias("user_id"),
        F.when(viewed, J.as_text(J.field(metadata, "page"))).alias("page"), doc.isNotNull().alias(WELL_FORMED))


def well_formed_only(typed: DataFrame) -> DataFrame:
    """Keep rows of well-formed records; apply after copies have been removed."""
    return typed.where(F.col(WELL_FORMED)).drop(WELL_FORMED)


def purchase_lines(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct typed purchases (type exactly ``purchase``) with their line amount, no defaults.

    The purchase test is applied after copies are removed, so it cannot be pushed into the
    parsing projection (which would parse every value twice).
    """
    keep = keep or []
    typed = typed_user_activity(records, keep=keep)
    rows = typed.select(*ID_COLUMNS, *keep, "user_id", line_amount().alias("amount"),
                        (F.col("activity_type") == F.lit(PURCHASE)).alias("_purchase"))
    return distinct_records(rows).where(F.col("_purchase")).drop("_purchase")


def line_amount(details_col: str = "details") -> F.Column:
    """Price times quantity with no defaults: NULL when either factor (or details) is NULL."""
    return F.col(f"{details_col}.price") * F.col(f"{details_col}.quantity").cast("double")


def _string_or_default(v) -> F.Column:
    return F.coalesce(J.string_value(v), F.lit(UNKNOWN))


def _bad_text_field(v) -> F.Column:
    """A present member that is not a JSON string (null included)."""
    return v.isNotNull() & ~J.is_string(J.kind(v))


def classify_user_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Defaulting parse of session events, with the rejection reason (NULL when accepted).

    Columns: ids, ``reason``, ``user_id``, ``event_type``, ``ts``, and ``value`` only on rejected
    rows (so that accepted rows carry no payload text further).
    """
    keep = keep or []
    staged = records.select(*ID_COLUMNS, *keep, "value", iso_micros(F.col("timestamp")).alias("_clock"),
                            J.json_object(F.col("value")).alias("_doc"))
    staged = staged.select(*ID_COLUMNS, *keep, "value", "_clock", "_doc",
                           J.field(F.col("_doc"), "user_id").alias("_u"),
                           J.field(F.col("_doc"), "event_type").alias("_t"),
                           J.field(F.col("_doc"), "timestamp").alias("_ts"))
    u, t, ts, clock = F.col("_u"), F.col("_t"), F.col("_ts"), F.col("_clock")
    reason = (F.when(F.col("_doc").isNull(), F.lit(MALFORMED))
              .when(_bad_text_field(u) | _bad_text_field(t), F.lit(BAD_FIELD)))
    tsk = J.kind(ts)
    ts_text = (F.when(ts.isNull(), clock)
               .when(F.is_variant_null(ts), F.lit(None).cast("string"))
               .when(J.is_string(tsk), J.string_value(ts))
               .otherwise(J.json_text(ts)))
    staged = staged.select(*ID_COLUMNS, *keep, "value", "_clock", reason.alias("reason"),
                           _string_or_default(u).alias("_user"), _string_or_default(t).alias("_type"),
                           ts_text.alias("_tstext"))
    ok = F.col("reason").isNull()
    return staged.select(
        *ID_COLUMNS, *keep, "reason",
        F.when(ok, F.col("_user")).otherwise(F.lit(UNKNOWN)).alias("user_id"),
        F.when(ok, F.col("_type")).otherwise(F.lit(PARSE_ERROR)).alias("event_type"),
        F.when(ok, F.col("_tstext")).otherwise(F.col("_clock")).alias("ts"),
        F.when(~ok, F.col("value")).alias("value"),
    )


def _factor(v, default: float) -> F.Column:
    k = J.kind(v)
    return (F.when(v.isNull(), F.lit(default))
            .when(J.is_boolean(k), F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
            .otherwise(F.try_variant_get(v, "$", "double")))


def _bad_factor(v) -> F.Column:
    k = J.kind(v)
    return v.isNotNull() & ~(J.is_number(k) | J.is_boolean(k))


def classify_user_activity(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Defaulting parse of activity, with the rejection reason (NULL when accepted).

    Only exact ``purchase`` rows have an amount: price (default 0.0) times quantity (default 1),
    booleans counting 1 and 0. Details that are not an object, a factor that is not a number or
    boolean, or a non-finite product reject a purchase; other types never look at details.
    """
    keep = keep or []
    staged = records.select(*ID_COLUMNS, *keep, "value", J.json_object(F.col("value")).alias("_doc"))
    doc = F.col("_doc")
    staged = staged.select(*ID_COLUMNS, *keep, "value", "_doc",
                           J.field(doc, "user_id").alias("_u"),
                           J.field(doc, "activity_type").alias("_t"),
                           J.field(doc, "details").alias("_d"))
    d = F.col("_d")
    staged = staged.select(*ID_COLUMNS, *keep, "value", "_doc", "_u", "_t", "_d",
                           J.field(d, "price").alias("_p"), J.field(d, "quantity").alias("_q"))
    u, t, p, q = F.col("_u"), F.col("_t"), F.col("_p"), F.col("_q")
    purchase = J.string_value(t) == F.lit(PURCHASE)
    amount = _factor(p, 0.0) * _factor(q, 1.0)
    staged = staged.select(*ID_COLUMNS, *keep, "value", "_doc", "_u", "_t", "_d", "_p", "_q",
                           F.coalesce(purchase, F.lit(False)).alias("_purchase"),
                           F.when(d.isNull(), F.lit(0.0)).otherwise(amount).alias("_amount"))
    amt = F.col("_amount")
    details_bad = d.isNotNull() & (~J.is_object(J.kind(d)) | _bad_factor(p) | _bad_factor(q)
                                   | F.isnan(amt) | (F.abs(amt) == F.lit(float("inf"))))
    reason = (F.when(F.col("_doc").isNull(), F.lit(MALFORMED))
              .when(_bad_text_field(u) | _bad_text_field(t), F.lit(BAD_FIELD))
              .when(F.col("_purchase") & details_bad, F.lit(BAD_DETAILS)))
    staged = staged.select(*ID_COLUMNS, *keep, "value", reason.alias("reason"),
                           _string_or_default(u).alias("_user"), _string_or_default(t).alias("_type"),
                           F.when(F.col("_purchase"), amt).otherwise(F.lit(0.0)).alias("_amt"))
    ok = F.col("reason").isNull()
    return staged.select(
        *ID_COLUMNS, *keep, "reason",
        F.when(ok, F.col("_user")).otherwise(F.lit(UNKNOWN)).alias("user_id"),
        F.when(ok, F.col("_type")).otherwise(F.lit(PARSE_ERROR)).alias("activity_type"),
        F.when(ok, F.col("_amt")).otherwise(F.lit(0.0)).alias("amount"),
        F.when(~ok, F.col("value")).alias("value"),
    )


def purchases_of(parsed: DataFrame) -> DataFrame:
    """Rows whose activity type is exactly ``purchase`` (case and blanks matter)."""
    return parsed.where(F.col("activity_type") == F.lit(PURCHASE)).drop("activity_type")
