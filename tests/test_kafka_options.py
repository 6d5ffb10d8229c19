"""The Kafka transport's options (the connector itself is not on this machine's classpath)."""

from shopstream.sources import topics


def test_source_reads_from_earliest_with_bounded_batches():
    opts = topics.kafka_source_options("user-events", "broker:9092", "metrics", min_partitions=64)
    assert opts["subscribe"] == "user-events"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["groupIdPrefix"] == "metrics"
    assert int(opts["maxOffsetsPerTrigger"]) > 0
    assert opts["minPartitions"] == "64"


def test_sink_waits_for_all_replicas_with_retries_and_batching():
    opts = topics.kafka_sink_options("user-activity", "broker:9092")
    assert opts["topic"] == "user-activity"
    assert opts["kafka.acks"] == "all"
    assert opts["kafka.retries"] == "3"
    assert opts["kafka.linger.ms"] == "10"
