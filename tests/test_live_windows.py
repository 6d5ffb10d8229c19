"""Processing-time windows close on the clock and place every record in exactly one window."""

import os
import time

from pyspark.sql import functions as F

from shopstream.plans import batch
from shopstream.session import table_path
from shopstream.streaming import jobs, runner


def test_clock_closes_windows_while_idle(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    events = jobs.TopicSource(table_path(tables, "event_messages"))
    activity = jobs.TopicSource(table_path(tables, "activity_messages"))
    out = str(tmp_path / "out")
    queries = jobs.live_windowed_metrics_job(spark, events, activity, out, str(tmp_path / "checkpoint"),
                                             width="5 seconds")
    try:
        # The input is read in the first seconds; the rest of the run is idle, so windows holding
        # data can only close because the clock moved on.
        time.sleep(25)
    finally:
        for q in queries:
            runner.stop_between_batches(q)
    rows = spark.read.parquet(out)
    counts = rows.where(F.col("metric") == "event_type_count").agg(F.sum("metric_value")).first()[0]
    assert counts == batch.user_events_table(spark, tables).count()
    buyers = {r.metric_key for r in rows.where(F.col("metric") == "user_total_spend").collect()}
    assert buyers == {r.user_id for r in batch.purchase_line_amounts(spark, tables).collect()}
