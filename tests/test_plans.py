"""Physical plans stay JVM-side, read only needed columns and parse each record once."""

import os
import pathlib
import re

from shopstream.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_counts_and_typed_tables_run_without_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for fn in (batch.running_event_counts, batch.user_events_table, batch.windowed_event_counts,
               batch.parse_user_activity, batch.purchase_line_amounts):
        assert "EvalPython" not in _plan(fn(spark, d)), fn.__name__


def test_scans_read_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", _formatted(spark, batch.running_event_counts(spark, d)))
    assert schemas and all("key:" not in s and "timestamp:" not in s for s in schemas)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", _formatted(spark, batch.windowed_event_counts(spark, d)))
    assert schemas and all("key:" not in s and "timestamp:" in s for s in schemas)


def test_parsing_is_not_copied_into_filters(spark, data_root):
    """A filter on a parse result placed before the dedupe would be pushed below the parsing
    projection and parse every value a second time; the parse lives in one projection only."""
    d = os.path.join(data_root, "sf0.001")

    def rejected_activity(spark, tables):
        return batch._classified_activity(spark, tables).where("reason IS NOT NULL")

    for fn in (batch.user_events_table, batch.user_activity_table, batch.purchases, batch.purchase_line_amounts,
               batch.windowed_user_spend, rejected_activity):
        nodes = [line for line in _plan(fn(spark, d)).splitlines() if "parseJson" in line]
        assert nodes and all(re.match(r"^[\s:+-]*Project ", line) for line in nodes), fn.__name__
        assert len(nodes) == 1, fn.__name__


def test_reconciliations_read_their_topic_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for fn in (batch.event_count_reconciliation, batch.spend_path_reconciliation):
        assert _plan(fn(spark, d)).count("FileScan") == 1, fn.__name__


def test_field_profile_removes_copies_without_sorting_messages(spark, data_root):
    """Rows that carry the fields of their message would be sorted, and fill a task's memory."""
    plan = _plan(batch.message_field_profile(spark, os.path.join(data_root, "sf0.001")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
