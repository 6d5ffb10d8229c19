"""Near-duplicate documents by SimHash, found with a hierarchical index in Gray order.

The upper nodes of the index are masked bit patterns: the 64 bits are cut into one block more than the
distance allows, so two fingerprints within the distance agree on a whole block and meet below its
pattern. Spark deals the fingerprints to these patterns. Below a pattern they are sorted by Gray rank, which
puts similar ones side by side, and runs of neighbours become nodes that hold the bits all of them share.
A search adds up the differences to the shared bits on its way down and leaves out a node, with all it holds,
once they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import ROW, apart_from, read_table, stage, with_row_keys
from shopstream.llm.components import smallest_reachable

SHINGLE, DISTANCE, SEED = 4, 4, 42
BITS, FANOUT = 64, 8
FRONTIER = 2_000_000  # pairs of a fingerprint and a node held at a time


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Bits set in over half the hashes of the text's word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 100_000):
        counts += np.unpackbits(hashes[part:part + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, shingle: int = SHINGLE) -> Column:
    """Fingerprints as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over fingerprints below several masked patterns, each pattern's rows side by side.

    ``root`` holds for each row the first row known to be linked with it, directly or over others.
    """

    def __init__(self, codes: np.ndarray, pattern: np.ndarray, distance: int):
        order = np.lexsort((gray_rank(codes), pattern))
        self.codes, self.distance = codes[order], distance
        pattern = pattern[order]
        self.end = np.searchsorted(pattern, pattern, "right")
        self.root = np.arange(len(codes))
        self.levels = []  # from single rows up: value of the shared bits, and their mask
        every, some = self.codes, self.codes
        while True:
            self.levels.append((every, ~(every ^ some)))
            if len(every) <= 1:
                break
            at = np.arange(0, len(every), FANOUT)
            every, some = np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)

    def _mixed(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lowest and highest root below each node: where they are one, the node is one group already."""
        low = high = self.root
        found = [(low, high)]
        for _ in self.levels[1:]:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            found.append((low, high))
        return found

    def _search(self, rows: np.ndarray, roots: list) -> tuple[np.ndarray, np.ndarray] | None:
        """Pairs of a row and a later one within the distance in another group; None if too many to hold."""
        widest = int((self.end[rows] - rows).max())
        level = min(len(self.levels) - 1, max(0, int(np.ceil(np.log(max(widest, 1)) / np.log(FANOUT)))))
        size = FANOUT ** level
        first = (rows + 1) // size
        spans = np.maximum((self.end[rows] - 1) // size - first + 1, 0)
        query = np.repeat(rows, spans)
        node = np.repeat(first - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
        apart, shared = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        while True:
            value, mask = self.levels[level]
            new = mask[node] & ~shared
            apart = apart + np.bitwise_count((self.codes[query] ^ value[node]) & new)
            low, high = roots[level]
            own = self.root[query]
            live = (apart <= self.distance) & ~((low[node] == own) & (high[node] == own))
            query, node, apart, shared = query[live], node[live], apart[live], (shared | new)[live]
            if level == 0:
                return query, node
            if len(query) * FANOUT > FRONTIER and len(rows) > 1:
                return None
            level -= 1
            size = FANOUT ** level
            query, apart, shared = (np.repeat(x, FANOUT) for x in (query, apart, shared))
            node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            inside = (node * size < self.end[query]) & ((node + 1) * size > query + 1) & (node < len(self.levels[level][0]))
            query, node, apart, shared = query[inside], node[inside], apart[inside], shared[inside]

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            if (low == high).all():
                return
            np.minimum.at(self.root, high, low)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """For every row that is linked with an earlier one, its code and that of its group's first row."""
        waiting, roots = [np.arange(i, min(i + 65536, len(self.codes))) for i in range(0, len(self.codes), 65536)][::-1], self._mixed()
        while waiting:
            rows = waiting.pop()
            found = self._search(rows, roots)
            if found is None:  # link the first half before looking at the rest: much of it then drops out
                waiting += [rows[len(rows) // 2:], rows[:len(rows) // 2]]
            elif len(found[0]):
                self._link(*found)
                roots = self._mixed()
        linked = self.root != np.arange(len(self.root))
        return self.codes[linked], self.codes[self.root[linked]]


def _whole_patterns(batches: Iterator[pa.RecordBatch], least: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted batches put together so that no pattern is cut."""
    kept = [np.empty(0, np.uint64), np.empty(0, np.int64)]
    waiting, rows = [kept], 0
    for batch in batches:
        waiting.append([batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()])
        rows += batch.num_rows
        if rows >= least:
            codes, pattern = map(np.concatenate, zip(*waiting))
            cut = int(np.searchsorted(pattern, pattern[-1]))
            if cut:
                yield codes[:cut], pattern[:cut]
            waiting, rows = [[codes[cut:], pattern[cut:]]], len(codes) - cut
    codes, pattern = map(np.concatenate, zip(*waiting))
    if len(codes):
        yield codes, pattern


def link_fingerprints(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (high, low) that connect all distinct fingerprints in ``codes`` (code) within the distance.

    Each group below a pattern gives at most one link a row, however many pairs are close.
    """
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    patterns = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m).cast("long")))
                                   for i, m in enumerate(signed))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, pattern in _whole_patterns(batches):
            a, b = (x.view(np.int64) for x in GrayIndex(own, pattern, distance).links())
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["high", "low"])

    return codes.select("code", patterns.alias("pattern")).repartition("pattern").sortWithinPartitions("pattern") \
        .mapInArrow(search, "high long, low long").filter("high != low")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, code (its fingerprint) and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links of close fingerprints lead to. Texts without words all
    have fingerprint 0 and so belong together. Rows without an id take part but name no component.
    """
    return _near_duplicates(with_row_keys(docs), shingle, distance).select("doc_id", "code", "component_id")


def _near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The same for rows with keys, which the result holds too, and kept: true for one row of each component."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW))
    rows = stage(docs.select(ROW, "doc_id", fingerprints("text", shingle).alias("code")), "fingerprints")
    codes = stage(rows.groupBy("code").agg(first.alias("least")), "fingerprint-codes")
    roots = smallest_reachable(link_fingerprints(codes, distance))
    rooted = codes.join(roots, codes.code == roots.node, "left").select("code", "least", F.coalesce("root", "code").alias("root"))
    rooted = stage(rooted, "fingerprint-roots")
    named = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return rows.join(rooted.join(named, "root").select("code", "first"), "code").select(
        ROW, "doc_id", "code", F.col("first.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that with the smallest id, of each near-duplicate group."""
    def drop(rows: DataFrame) -> DataFrame:
        keyed = stage(with_row_keys(rows), "near-duplicate-rows")
        gone = _near_duplicates(keyed).filter("NOT kept").select(ROW)
        return keyed.join(gone.hint("shuffle_hash"), ROW, "left_anti")

    return apart_from(docs, ["doc_id", "text"], drop)
