"""Spark jobs for a web shop's two message topics: session events and shopping activity.

The package reads topic records (from Kafka or from a folder of parquet files with the same
envelope columns), validates and parses the JSON payloads without stopping on bad input, and
computes event counts per type and purchase spend per user, as running totals, per-record
changelogs and tumbling windows, in batch and in Structured Streaming.
"""

import sys

try:
    # Ship this package's Python helpers (pandas UDFs, state functions) to executors by value,
    # so workers need no installed copy of it.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
