"""Aggregations: running totals, tumbling windows, metric rows and reconciliations.

Counts are ``count(*)``; money is summed exactly (``functions.exact``) so that totals never
depend on partitioning, batch boundaries or arrival order. Window assignment is a projection
(``window()`` is epoch aligned and half-open), so every aggregate below is one partial aggregate
per task, one shuffle on the group keys and one final aggregate: a hot user or a dominant event
type is pre-aggregated inside each task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exact import exact_sum
from ..schemas import EVENT_TYPE_COUNT, USER_TOTAL_SPEND

TEN_SECONDS = "10 seconds"
ONE_DAY = "1 day"


def running_event_counts(parsed_events: DataFrame) -> DataFrame:
    """``(event_type, count)`` over all parsed events, ``unknown`` and ``parse_error`` included."""
    return parsed_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def running_user_spend(purchases: DataFrame) -> DataFrame:
    """``(user_id, total_spend)``: exact sum of purchase amounts per user, as the nearest double."""
    return exact_sum(purchases.select("user_id", "amount"), ["user_id"], "amount", "total_spend")


def with_proc_time(df: DataFrame, clock: Column | None = None, name: str = "proc_time") -> DataFrame:
    """Stamp rows with processing time (one reading per micro-batch), or with a supplied clock column."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def combine_metrics(*frames: DataFrame) -> DataFrame:
    """Both metrics in one result set: rows are stacked by name and never merged across metrics."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def window_end(time_col: str, width: str) -> Column:
    """End of the epoch-aligned tumbling window ``[start, end)`` holding ``time_col``."""
    return F.window(F.col(time_col), width).end


def metric_rows(df: DataFrame, metric: str, key: str, value: str, at: str) -> DataFrame:
    """Shape rows as ``(metric, metric_key, metric_value DOUBLE, updated_at TIMESTAMP)``."""
    return df.select(F.lit(metric).alias("metric"), F.col(key).cast("string").alias("metric_key"),
                     F.col(value).cast("double").alias("metric_value"),
                     F.col(at).cast("timestamp").alias("updated_at"))


def windowed_event_counts(events: DataFrame, time_col: str = "timestamp",
                          width: str = TEN_SECONDS) -> DataFrame:
    """Events per type and window as metric rows; a NULL type is its own group."""
    counted = (events.select("event_type", window_end(time_col, width).alias("_end"))
               .groupBy("_end", "event_type").agg(F.count(F.lit(1)).alias("_n")))
    return metric_rows(counted, EVENT_TYPE_COUNT, "event_type", "_n", "_end")


def windowed_user_spend(amounts: DataFrame, time_col: str = "timestamp",
                        width: str = TEN_SECONDS) -> DataFrame:
    """Exact spend per user and window as metric rows; NULL amounts are skipped, all-NULL gives NULL."""
    keyed = amounts.select("user_id", "amount", window_end(time_col, width).alias("_end"))
    summed = exact_sum(keyed, ["_end", "user_id"], "amount", "_sum")
    return metric_rows(summed, USER_TOTAL_SPEND, "user_id", "_sum", "_end")


def event_count_reconciliation(events: DataFrame) -> DataFrame:
    """Per event type, the defaulting parser's count beside the typed table's count.

    ``events`` holds both readings of every record: event_type, and typed_event_type where ``typed``.
    Each record gives a row per reading, so one scan and one aggregate serve both.
    """
    readings = F.array(F.struct(F.col("event_type"), F.lit(1).alias("parsed"), F.lit(0).alias("typed")),
                       F.struct(F.col("typed_event_type").alias("event_type"), F.lit(0).alias("parsed"),
                                F.col("typed").cast("int").alias("typed")))
    return (events.select(F.inline(readings)).where("parsed + typed = 1").groupBy("event_type")
            .agg(F.sum("parsed").alias("parsed_count"), F.sum("typed").alias("typed_count")))


def spend_path_reconciliation(activity: DataFrame) -> DataFrame:
    """Per user, spend from the defaulting parser beside spend from the typed table, and the gap.

    ``activity`` holds both readings of every record: user_id and amount where ``parsed`` is a purchase,
    typed_user_id and typed_amount where ``typed`` is one.
    """
    readings = F.array(F.struct("user_id", "amount", F.lit("parsed").alias("_path"), F.col("parsed").alias("_bought")),
                       F.struct(F.col("typed_user_id").alias("user_id"), F.col("typed_amount").alias("amount"),
                                F.lit("typed").alias("_path"), F.col("typed").alias("_bought")))
    stacked = activity.select(F.inline(readings)).where("_bought")
    totals = exact_sum(stacked, ["user_id", "_path"], "amount", "_total")
    paired = totals.groupBy("user_id").agg(
        F.max(F.when(F.col("_path") == "parsed", F.col("_total"))).alias("parsed_spend"),
        F.max(F.when(F.col("_path") == "typed", F.col("_total"))).alias("typed_spend"))
    return paired.select("user_id", "parsed_spend", "typed_spend",
                         (F.coalesce("parsed_spend", F.lit(0.0)) - F.coalesce("typed_spend", F.lit(0.0)))
                         .alias("gap"))


def parse_outcome_counts(classified: DataFrame) -> DataFrame:
    """Distinct records per topic and outcome (``ok`` or the rejection reason)."""
    return (classified.select("topic", F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome"))
            .groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("records")))
