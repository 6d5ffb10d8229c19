"""Per-record running totals ("changelogs") without one task per key.

A keyed running total written as ``sum(...) OVER (PARTITION BY key ORDER BY ...)`` sends every row
of a key to one task; with a handful of event types, or one user holding a large share of the
purchases, that task holds a large share of the data. Instead the ordered rows of each key are cut
into *blocks* by their order columns (``partition`` and ``offset // block_size``):

1. total per ``(key, block)`` with a partial aggregate;
2. exclusive prefix of the block totals per key (one row per block, so small);
3. join the prefix back to the rows on ``(key, block)`` and finish with a window over
   ``(key, block)``, whose groups hold at most ``block_size`` offsets of one partition.

Both passes read the same narrowed rows, so these are checkpointed once (to the shared
checkpoint folder) instead of being parsed and deduplicated twice; this also cuts the lineage, so
a lost executor never sends the job back to the raw topic.

The join's shuffle on ``(key, block)`` also serves the final window, and a hot key is spread over
as many tasks as it has blocks.

Exact running sums cannot use bigint windows. There, rows are sorted over all tasks by key and order, each
task adds up its own stretch, and only the totals of keys that cross a border between tasks are carried on.

Both forms can go on from saved totals, so a stream can apply them to each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import ExactTotal
from ..session import checkpoint_root

BLOCK_SIZE = 1 << 16


def _block_columns(order_cols: list[str], block_size: int) -> tuple[list, list[str]]:
    *lead, last = order_cols
    names = [f"_b{i}" for i in range(len(order_cols))]
    cols = [F.col(c).alias(n) for c, n in zip(lead, names)]
    cols.append(F.floor(F.col(last) / F.lit(block_size)).alias(names[-1]))
    return cols, names


def _materialized(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _join_on(left: DataFrame, right: DataFrame, key: str, blocks: list[str]) -> DataFrame:
    # Null-safe throughout: an inferred IS NOT NULL filter would be pushed into one branch only,
    # and the two branches could then no longer share the exchange that removes copies.
    cond = [left[key].eqNullSafe(right[key])] + [left[b].eqNullSafe(right[b]) for b in blocks]
    return left.join(right, reduce(lambda a, b: a & b, cond), "inner").drop(right[key]).drop(
        *[right[b] for b in blocks])


def running_count_changelog(df: DataFrame, key: str, order_cols: list[str], out: str, block_size: int = BLOCK_SIZE,
                            start: DataFrame | None = None, hold: Callable[[DataFrame], DataFrame] = _materialized) -> DataFrame:
    """Each row with ``out`` = the number of rows of its key up to and including it.

    ``start`` (key, total) holds the counts to go on from; ``hold`` stores rows that are read more than once.
    """
    bcols, bnames = _block_columns(order_cols, block_size)
    rows = hold(df.select("*", *bcols))
    counts = rows.groupBy(key, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(F.col(key), *bnames, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    if start is not None:
        saved = start.select(F.col(key).alias("_key"), F.col("total").alias("_saved"))
        bases = bases.join(saved, bases[key].eqNullSafe(saved["_key"]), "left").select(
            key, *bnames, (F.col("_base") + F.coalesce("_saved", F.lit(0))).alias("_base"))
    joined = _join_on(rows, bases, key, bnames)
    within = Window.partitionBy(key, *bnames).orderBy(*order_cols)
    return joined.select(*df.columns, (F.col("_base") + F.row_number().over(within)).cast("long").alias(out))


def _add_up(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Running totals within each task's stretch of sorted rows.

    Adds _sum to every row, _exact (the same without rounding) to rows whose key may have begun in an earlier task, and
    _part, the task's number. One more row for each key and task, marked _end, holds the key's total there.
    """
    schema = T.StructType([*rows.drop("_start").schema.fields, T.StructField("_sum", T.DoubleType()),
                           T.StructField("_exact", T.StringType()), T.StructField("_part", T.IntegerType()),
                           T.StructField("_end", T.BooleanType())])
    names = rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, current, total, first, started, layout = TaskContext.get().partitionId(), None, None, True, False, None

        def end_row() -> pa.RecordBatch:
            last = {key: current, "_exact": total.text(), "_part": part, "_end": True}
            return pa.RecordBatch.from_pylist([{name: last.get(name) for name in layout.names}], layout)

        for batch in batches:
            own = batch.drop_columns(["_start"])
            layout = pa.schema([*own.schema, ("_sum", pa.float64()), ("_exact", pa.string()), ("_part", pa.int32()), ("_end", pa.bool_())])
            sums, exact, kept, ends = [], [], [], []
            for i, (k, x, start) in enumerate(zip(*(batch.column(names.index(c)).to_pylist() for c in (key, value, "_start")))):
                if not started or k != current:
                    if started:
                        ends.append((current, total.text()))
                        first = False
                    current, total, started = k, ExactTotal(), True
                if start is not None:
                    total.merge(start)
                    continue
                total.add(x)
                kept.append(i)
                sums.append(total.value())
                exact.append(total.text() if first else None)
            n = len(kept)
            yield pa.RecordBatch.from_arrays([*own.take(pa.array(kept, pa.int64())).columns, pa.array(sums, pa.float64()),
                                              pa.array(exact, pa.string()), pa.array([part] * n, pa.int32()),
                                              pa.array([False] * n)], schema=layout)
            if ends:
                yield pa.RecordBatch.from_pylist([{name: {key: k, "_exact": t, "_part": part, "_end": True}.get(name)
                                                   for name in layout.names} for k, t in ends], layout)
        if started:
            yield end_row()

    return rows.mapInArrow(scan, schema)


@F.pandas_udf(T.ArrayType(T.StructType().add("part", T.IntegerType()).add("before", T.StringType()).add("upto", T.StringType())))
def _carry(parts: pd.Series) -> pd.Series:
    """A key's totals by task as totals before (null for its first task) and after each task."""
    def carried(own) -> list[dict]:
        total, found = ExactTotal(), []
        for entry in sorted(own, key=lambda e: e["part"]):
            before = total.text() if found else None
            total.merge(entry["exact"])
            found.append({"part": entry["part"], "before": before, "upto": total.text()})
        return found
    return pd.Series([carried(own) for own in parts], dtype=object)


@F.pandas_udf(T.DoubleType())
def _sum_of(before: pd.Series, exact: pd.Series) -> pd.Series:
    def both(a: str, b: str) -> float | None:
        total = ExactTotal(a)
        total.merge(b)
        return total.value()
    return pd.Series([both(a, b) if a and b else None for a, b in zip(before, exact)], dtype="float64")


def running_sums(df: DataFrame, key: str, order_cols: list[str], value: str, out: str, start: DataFrame | None = None,
                 hold: Callable[[DataFrame], DataFrame] = _materialized) -> tuple[DataFrame, DataFrame]:
    """Each row with ``out`` = exact sum of ``value`` over its key's rows up to it, and the totals (key, total) at the end.

    Totals are texts of ``ExactTotal``; ``start`` holds those to go on from, for keys of ``df`` only.
    """
    rows = hold(df).withColumn("_start", F.lit(None).cast("string"))
    if start is not None:  # sorted before the key's rows, as their order columns are null
        saved = start.select(key, F.col("total").alias("_start"))
        rows = rows.unionByName(saved, allowMissingColumns=True)
    dealt = rows.repartitionByRange(key, *order_cols).sortWithinPartitions(key, *order_cols)
    scanned = hold(_add_up(dealt, key, value))
    ends = scanned.where("_end").groupBy(key).agg(F.collect_list(F.struct(F.col("_part").alias("part"), F.col("_exact").alias("exact")))
                                                  .alias("parts")).select(key, F.size("parts").alias("n"), _carry("parts").alias("parts"))
    # A task can have one key that began in an earlier one, so this has at most a row for each task.
    crossing = ends.where("n > 1").select(F.col(key).alias("_key"), F.inline("parts")).where("before IS NOT NULL").select(
        "_key", F.col("part").alias("_at"), "before")
    found = scanned.where("NOT _end").join(F.broadcast(crossing), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_at")), "left")
    sums = found.select(*df.columns, F.when(F.col("before").isNull(), F.col("_sum")).otherwise(_sum_of("before", "_exact")).alias(out))
    return sums, ends.select(key, F.element_at("parts", -1)["upto"].alias("total"))


def running_sum_changelog(df: DataFrame, key: str, order_cols: list[str], value: str, out: str) -> DataFrame:
    """Each row with ``out`` = exact sum of ``value`` over its key's rows up to it, as a double."""
    return running_sums(df, key, order_cols, value, out)[0]


def running_max_before(df: DataFrame, key: str, order_cols: list[str], value: str, out: str,
                       block_size: int = BLOCK_SIZE) -> DataFrame:
    """Each row with ``out`` = the largest ``value`` among its key's earlier rows (NULL for the first).

    The same blocked scheme as the running totals, with ``max`` as the combining step.
    """
    bcols, bnames = _block_columns(order_cols, block_size)
    rows = _materialized(df.select("*", *bcols))
    maxima = rows.groupBy(key, *bnames).agg(F.max(value).alias("_m"))
    before = Window.partitionBy(key).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    bases = maxima.select(F.col(key), *bnames, F.max("_m").over(before).alias("_base"))
    joined = _join_on(rows, bases, key, bnames)
    within = Window.partitionBy(key, *bnames).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(*df.columns, F.greatest(F.col("_base"), F.max(value).over(within)).alias(out))
