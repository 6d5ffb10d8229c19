"""Starting, finishing and reading back streaming queries.

Sinks written through ``foreachBatch`` store each micro-batch under ``batch_id=<n>`` and
overwrite that folder when a batch is replayed after a failure, so a replay never adds rows.
Upsert tables are read back as the newest row per key.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, checkpoint: str, *, sink: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, fmt: str = "parquet", mode: str = "append", trigger: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint, either into a file sink or through ``foreachBatch``.

    Without a ``trigger`` it takes what its source holds now and ends; with one ("10 seconds") it looks for more input
    that often until it is stopped.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format(fmt).option("path", path).start()


class _LateRows:
    """Counts the rows that a query dropped as late, from one look at its progress to the next."""

    def __init__(self):
        self.seen = ""

    def since(self, query: StreamingQuery) -> int:
        steps = [p for p in query.recentProgress if p.timestamp > self.seen]
        self.seen = max((p.timestamp for p in steps), default=self.seen)
        return sum(op.numRowsDroppedByWatermark for p in steps for op in p.stateOperators)


def run_all(queries: list[StreamingQuery], until: Callable[[], bool] | None = None) -> None:
    """Run the queries of a job until all have ended, or until ``until`` says so.

    If one fails, or drops a record because its window had closed, the others are stopped and the error is raised.
    """
    late = [_LateRows() for _ in queries]
    try:
        while True:
            running = [q for q in queries if q.isActive]
            for q, rows in zip(queries, late):
                if q.exception() is not None:
                    raise q.exception()
                if n := rows.since(q):
                    raise RuntimeError(f"{n} rows came after their window had closed; allow for more lateness and run again")
            if not running or (until is not None and until()):
                return
            running[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                stop_between_batches(q)


def stop_between_batches(query: StreamingQuery, patience: float = 30.0) -> None:
    """Stop a live query once its current micro-batch has committed (or after ``patience`` s)."""
    deadline = time.time() + patience
    while query.isActive and query.status.get("isTriggerActive") and time.time() < deadline:
        time.sleep(0.1)
    query.stop()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch (after ``transform``) idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))
    return write


def latest_per_key(rows: DataFrame, keys: list[str], order: Column | str = "batch_id") -> DataFrame:
    """The newest row of each key (by ``order``), as an upsert table holds it."""
    w = Window.partitionBy(*keys).orderBy((F.col(order) if isinstance(order, str) else order).desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
