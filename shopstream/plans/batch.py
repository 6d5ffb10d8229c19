"""Batch queries over replayed topics.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``event_messages.parquet``
and ``activity_messages.parquet`` (topic dumps with envelope columns) and the flat
``event_records`` / ``activity_records`` tables, and returns a lazy DataFrame.

Plan shape, which holds at any scale: the parquet scan reads only the envelope columns a query
uses; parsing is a per-record projection inside one whole-stage-codegen stage; rows are narrowed
to the few columns a query keeps *before* copies of a record are removed, so the only shuffle of
the dedupe moves ids and short fields, never payload text (rejected records excepted); every
aggregate is partial per task before its shuffle. Time windows use the envelope timestamp,
which stands for arrival time so that replays give fixed results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, parsing, profile, shopping, visits
from ..operators.changelog import running_count_changelog, running_max_before, running_sum_changelog
from ..session import scratch_path, table_path
from ..sources.topics import decode_records, distinct_records, read_topic_folder

EVENT_MESSAGES = "event_messages"
ACTIVITY_MESSAGES = "activity_messages"
EVENT_RECORDS = "event_records"
ACTIVITY_RECORDS = "activity_records"


ARRIVED_AT = "arrived_at"


def topic_records(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Decoded records of one topic dump, copies not yet removed.

    ``arrived_at`` repeats the envelope timestamp under a name that cannot clash with the
    payload's own ``timestamp`` text field; windows are cut on it.
    """
    recs = decode_records(read_topic_folder(spark, table_path(tables_dir, table)))
    return recs.withColumn(ARRIVED_AT, F.col("timestamp"))


def _ids_dropped(df: DataFrame) -> DataFrame:
    return df.drop("topic")


# -- reading ---------------------------------------------------------------------------------

def read_event_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct decoded records of the session-event topic."""
    recs = distinct_records(topic_records(spark, tables_dir, EVENT_MESSAGES))
    return recs.select("partition", "offset", "key", "value", "timestamp")


def read_activity_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct decoded records of the shopping-activity topic."""
    recs = distinct_records(topic_records(spark, tables_dir, ACTIVITY_MESSAGES))
    return recs.select("partition", "offset", "key", "value", "timestamp")


# -- typed tables ----------------------------------------------------------------------------

def _declared(view: str, rows: DataFrame) -> DataFrame:
    table = _ids_dropped(rows)
    table.createOrReplaceTempView(view)
    return table


def user_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed session events of well-formed records, one row per distinct record; SQL finds them as user_events."""
    return _declared("user_events", parsing.well_formed_only(distinct_records(parsing.typed_user_events(
        topic_records(spark, tables_dir, EVENT_MESSAGES)))))


def user_activity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed activity with nested purchase details, one row per distinct record; SQL finds it as user_activity."""
    return _declared("user_activity", parsing.well_formed_only(distinct_records(parsing.typed_user_activity(
        topic_records(spark, tables_dir, ACTIVITY_MESSAGES)))))


def _typed_events_timed(spark, tables_dir) -> DataFrame:
    recs = topic_records(spark, tables_dir, EVENT_MESSAGES)
    return parsing.well_formed_only(distinct_records(parsing.typed_user_events(recs, keep=[ARRIVED_AT])))


def _line_amounts(spark, tables_dir, keep: list[str] | None = None) -> DataFrame:
    """Typed purchases with ``amount = price * quantity`` (no defaults)."""
    recs = topic_records(spark, tables_dir, ACTIVITY_MESSAGES)
    return parsing.purchase_lines(recs, keep=keep)


def purchase_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed purchase rows with their line amount, price times quantity, without defaults."""
    return _ids_dropped(_line_amounts(spark, tables_dir))


# -- defaulting parsers ----------------------------------------------------------------------

def _classified_events(spark, tables_dir, keep: list[str] | None = None) -> DataFrame:
    recs = topic_records(spark, tables_dir, EVENT_MESSAGES)
    return distinct_records(parsing.classify_user_events(recs, keep=keep))


def _classified_activity(spark, tables_dir, keep: list[str] | None = None) -> DataFrame:
    recs = topic_records(spark, tables_dir, ACTIVITY_MESSAGES)
    return distinct_records(parsing.classify_user_activity(recs, keep=keep))


def parse_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(user_id, event_type, ts)`` row per distinct session-event record, with defaults."""
    return _classified_events(spark, tables_dir).select("partition", "offset", "user_id", "event_type", "ts")


def parse_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(user_id, activity_type, amount)`` row per distinct activity record, with defaults."""
    return _classified_activity(spark, tables_dir).select(
        "partition", "offset", "user_id", "activity_type", "amount")


def _purchases(spark, tables_dir, keep: list[str] | None = None) -> DataFrame:
    return parsing.purchases_of(_classified_activity(spark, tables_dir, keep=keep))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows whose type is exactly ``purchase``, with the amount each adds to spend."""
    return _purchases(spark, tables_dir).select("partition", "offset", "user_id", "amount")


def set_aside(records: DataFrame, path: str) -> DataFrame:
    """Write parsed records to a table, rejected ones (those with a reason) apart; return these.

    Both parts come from one pass over the topic. The accepted records go on from ``path``/rejected=false.
    """
    rows = records.drop("topic").withColumn("rejected", F.col("reason").isNotNull())
    rows.write.partitionBy("rejected").parquet(path)
    kept = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return kept.where("rejected").select("partition", "offset", "reason", "value")


def quarantine_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected session-event records with the reason and their original text, set aside in a table."""
    return set_aside(_classified_events(spark, tables_dir), scratch_path(spark, "event-messages"))


def quarantine_activity_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected activity records with the reason and their original text, set aside in a table."""
    return set_aside(_classified_activity(spark, tables_dir), scratch_path(spark, "activity-messages"))


def parse_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per topic accepted (``ok``) or rejected for each reason."""
    both = (_classified_events(spark, tables_dir).select("topic", "reason")
            .unionByName(_classified_activity(spark, tables_dir).select("topic", "reason")))
    return metrics.parse_outcome_counts(both)


# -- running totals and changelogs -----------------------------------------------------------

def running_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events per event type since the start of the topic."""
    return metrics.running_event_counts(_classified_events(spark, tables_dir))


def running_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact purchase spend per user since the start of the topic."""
    return metrics.running_user_spend(_purchases(spark, tables_dir))


def event_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of the record's event type after every session event."""
    events = _classified_events(spark, tables_dir).select("partition", "offset", "event_type")
    return running_count_changelog(events, "event_type", ["partition", "offset"], "count").select(
        "event_type", "count")


def user_spend_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's running exact spend after every purchase, in (partition, offset) order."""
    rows = _purchases(spark, tables_dir).select("partition", "offset", "user_id", "amount")
    return running_sum_changelog(rows, "user_id", ["partition", "offset"], "amount", "total_spend").select(
        "partition", "offset", "user_id", "amount", "total_spend")


# -- windows ---------------------------------------------------------------------------------

def _windowed_events(spark, tables_dir, width) -> DataFrame:
    return metrics.windowed_event_counts(_typed_events_timed(spark, tables_dir), ARRIVED_AT, width)


def _windowed_spend(spark, tables_dir, width) -> DataFrame:
    return metrics.windowed_user_spend(_line_amounts(spark, tables_dir, keep=[ARRIVED_AT]), ARRIVED_AT, width)


def windowed_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events per type in 10-second windows, as metric rows."""
    return _windowed_events(spark, tables_dir, metrics.TEN_SECONDS)


def windowed_event_counts_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events per type in one-day windows, as metric rows."""
    return _windowed_events(spark, tables_dir, metrics.ONE_DAY)


def windowed_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact typed purchase spend per user in 10-second windows, as metric rows."""
    return _windowed_spend(spark, tables_dir, metrics.TEN_SECONDS)


def windowed_user_spend_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact typed purchase spend per user in one-day windows, as metric rows."""
    return _windowed_spend(spark, tables_dir, metrics.ONE_DAY)


def windowed_metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both 10-second windowed metrics in the shared sink shape."""
    return metrics.combine_metrics(windowed_event_counts(spark, tables_dir), windowed_user_spend(spark, tables_dir))


def windowed_event_counts_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second event counts from the defaulting parser, so parse_error and unknown stay visible."""
    events = _classified_events(spark, tables_dir, keep=[ARRIVED_AT])
    return metrics.windowed_event_counts(events, ARRIVED_AT, metrics.TEN_SECONDS)


def windowed_user_spend_defaulted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-second spend per user from the defaulting parser's amounts (agrees with running totals)."""
    rows = _purchases(spark, tables_dir, keep=[ARRIVED_AT])
    return metrics.windowed_user_spend(rows, ARRIVED_AT, metrics.TEN_SECONDS)


# -- reconciliations -------------------------------------------------------------------------

def event_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type, the defaulting parser's count beside the typed table's count."""
    recs = topic_records(spark, tables_dir, EVENT_MESSAGES)
    typed = parsing.typed_user_events(recs, keep=["value", ARRIVED_AT]).select(
        *parsing.ID_COLUMNS, "value", F.col(ARRIVED_AT).alias("timestamp"),
        F.col("event_type").alias("typed_event_type"), F.col(parsing.WELL_FORMED).alias("typed"))
    both = parsing.classify_user_events(typed, keep=["typed_event_type", "typed"])
    return metrics.event_count_reconciliation(distinct_records(
        both.select(*parsing.ID_COLUMNS, "event_type", "typed_event_type", "typed")))


def spend_path_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, parsed spend beside typed spend and their gap."""
    recs = topic_records(spark, tables_dir, ACTIVITY_MESSAGES)
    bought = lambda name: (F.col("activity_type") == parsing.PURCHASE).alias(name)
    typed = parsing.typed_user_activity(recs, keep=["value"]).select(
        *parsing.ID_COLUMNS, "value", F.col("user_id").alias("typed_user_id"),
        parsing.line_amount().alias("typed_amount"), bought("typed"))
    kept = ["typed_user_id", "typed_amount", "typed"]
    both = parsing.classify_user_activity(typed, keep=kept)
    return metrics.spend_path_reconciliation(distinct_records(
        both.select(*parsing.ID_COLUMNS, "user_id", "amount", bought("parsed"), *kept)))


# -- shopping ------------------------------------------------------------------------------------

def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = topic_records(spark, tables_dir, ACTIVITY_MESSAGES)
    return parsing.well_formed_only(distinct_records(parsing.shopping_actions(recs, keep=[ARRIVED_AT])))


def user_spend_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact purchase spend per product and day of arrival."""
    return shopping.spend_by_product(_actions(spark, tables_dir), ARRIVED_AT)


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits over both topics, split by 30 minutes of inactivity."""
    return visits.user_visits(_typed_events_timed(spark, tables_dir), _actions(spark, tables_dir), ARRIVED_AT)


def page_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from page to page in users' visits, with the pages where visits enter and end."""
    views = distinct_records(parsing.browsing_events(topic_records(spark, tables_dir, EVENT_MESSAGES), keep=[ARRIVED_AT]))
    return visits.page_flows(parsing.well_formed_only(views), _actions(spark, tables_dir), ARRIVED_AT)


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in the same visit, in at least two visits."""
    return visits.bought_together(_typed_events_timed(spark, tables_dir), _actions(spark, tables_dir), ARRIVED_AT)


def cart_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the products put in carts: bought, taken out or left, and how long buyers waited."""
    return shopping.cart_conversion(_actions(spark, tables_dir), ARRIVED_AT)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each first day came back on each later day."""
    return shopping.user_retention(_typed_events_timed(spark, tables_dir), _actions(spark, tables_dir), ARRIVED_AT)


def message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that messages of both topics carry, with their JSON types and when each was seen."""
    both = topic_records(spark, tables_dir, EVENT_MESSAGES).unionByName(topic_records(spark, tables_dir, ACTIVITY_MESSAGES))
    return profile.field_profile(both, ARRIVED_AT)


def search_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per text, with the purchases and spend that followed them."""
    return shopping.search_revenue(_actions(spark, tables_dir), ARRIVED_AT)


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies, resends and gaps per partition of both topics."""
    events, activity = (read_topic_folder(spark, table_path(tables_dir, t)) for t in (EVENT_MESSAGES, ACTIVITY_MESSAGES))
    return shopping.delivery_audit(events.unionByName(activity))


# -- arrival order -----------------------------------------------------------------------------

def _late_records(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    recs = distinct_records(topic_records(spark, tables_dir, table).select("topic", "partition", "offset",
                                                                           "timestamp"))
    ahead = running_max_before(recs, "partition", ["offset"], "timestamp", "latest_before")
    late = ahead.where(F.col("latest_before") > F.col("timestamp"))
    return late.select("topic", "partition", "offset", "timestamp", "latest_before",
                       ((F.unix_micros("latest_before") - F.unix_micros("timestamp")) / F.lit(1e6))
                       .alias("behind_seconds"))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose envelope time is behind a time already seen earlier in their partition.

    One row per such distinct record of either topic, with the newest earlier time and how many
    seconds the record trails it. The largest ``behind_seconds`` is the lateness a windowed job
    must allow so that no record is dropped.
    """
    return _late_records(spark, tables_dir, EVENT_MESSAGES).unionByName(
        _late_records(spark, tables_dir, ACTIVITY_MESSAGES))
