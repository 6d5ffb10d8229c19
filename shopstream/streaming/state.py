"""What streams remember: the offsets they have taken, and exact spend per user.

``new_records`` keeps one bit per offset, so the state of a long stream grows by a small share of its records.

``applyInPandasWithState`` keeps one small row per user in the checkpointed state store: the exact total so far, as the
text of an ``ExactTotal``. Each task first adds up its own purchases, so the state sees one row per user and task,
however many purchases a user makes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.exact import ExactTotal

BLOCK = 8192  # offsets whose bits share one row of state
USERS_HELD = 100_000  # totals that a task keeps before it hands them on


def new_records(rows: DataFrame) -> DataFrame:
    """Rows of a stream (topic, partition, offset, ...) whose record has not come before.

    The result is the same as that of ``distinct_records``, but the state holds a bit for each offset instead of a row.
    A job may have no other stateful step after it. Columns of doubles have to come as text, since pandas takes NaN
    for null.
    """
    if doubles := [name for name, kind in rows.dtypes if "double" in kind or "float" in kind]:
        raise ValueError(f"pass these columns as text: {', '.join(doubles)}")

    columns = rows.columns

    def unseen(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
        seen = np.unpackbits(packed).astype(bool)
        for pdf in pdfs:
            pdf = pdf.drop_duplicates("offset")
            places = pdf["offset"].to_numpy() % BLOCK
            fresh = ~seen[places]
            seen[places] = True
            yield pdf.loc[fresh, columns]
        state.update((np.packbits(seen).tobytes(),))

    return rows.withColumn("block", F.expr(f"offset DIV {BLOCK}")).groupBy("topic", "partition", "block").applyInPandasWithState(
        unseen, rows.schema, "seen BINARY", "append", GroupStateTimeout.NoTimeout)


def partial_totals(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, part)``: exact sums of ``value`` per key within each task, as texts of ``ExactTotal``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = defaultdict(ExactTotal)

        def handed_on() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()),
                                                pa.array([t.text() for t in totals.values()], pa.string())], [key, "part"])
            totals.clear()
            return found

        for batch in batches:
            for k, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[k].add(x)
            if len(totals) > USERS_HELD:
                yield handed_on()
        yield handed_on()

    return rows.select(key, value).mapInArrow(add_up, f"{key} STRING, part STRING")


def _total_per_batch(key_name: str, out: str):
    def apply(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else None
        total = ExactTotal(before)
        for pdf in pdfs:
            for part in pdf["part"]:
                total.merge(part)
        state.update((total.text(),))
        # A key's first rows always produce a row; later ones only when its total moved.
        if before is None or total.value() != ExactTotal(before).value():
            yield pd.DataFrame({key_name: [key[0]], out: [total.value()]})
    return apply


def running_total_stream(rows: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per key whose total a micro-batch changed (or first saw), with its exact total so far."""
    return partial_totals(rows, key, value).groupBy(key).applyInPandasWithState(
        _total_per_batch(key, out), f"{key} STRING, {out} DOUBLE", "total STRING", "append", GroupStateTimeout.NoTimeout)
