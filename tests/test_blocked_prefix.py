"""Running totals give the same rows whatever the block size and partition count."""

import os
from collections import Counter


from shopstream.operators import changelog
from shopstream.plans import batch


def _changelogs(spark, tables, block_size):
    events = batch._classified_events(spark, tables).select("partition", "offset", "event_type")
    counts = changelog.running_count_changelog(events, "event_type", ["partition", "offset"], "count", block_size)
    buys = batch._purchases(spark, tables).select("partition", "offset", "user_id", "amount")
    sums = changelog.running_sum_changelog(buys, "user_id", ["partition", "offset"], "amount", "total")
    late = changelog.running_max_before(
        batch.topic_records(spark, tables, "event_messages").select("topic", "partition", "offset", "timestamp")
        .dropDuplicates(["partition", "offset"]), "partition", ["offset"], "timestamp", "before", block_size)
    return (Counter((r.event_type, r["count"]) for r in counts.collect()),
            {(r.partition, r.offset): (r.user_id, r.total) for r in sums.collect()},
            {(r.partition, r.offset): r.before for r in late.collect()})


def test_block_size_and_partitions_do_not_matter(spark, data_root):
    tables = os.path.join(data_root, "odd")
    reference = _changelogs(spark, tables, changelog.BLOCK_SIZE)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, block in [("1", 7), ("5", 64), ("3", 1)]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert _changelogs(spark, tables, block) == reference
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
