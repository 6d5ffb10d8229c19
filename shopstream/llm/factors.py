"""Cutting passages that an earlier document already has, by relative Lempel-Ziv parsing.

A document is factored greedily against reference blocks made of earlier documents: from left to right, the longest
string of words that the block has, too. Factors of at least a window's length are duplicate spans; windows across a
factor's end are looked up as well, as another reference may hold them whole.

No document can be compared with all others, so Spark first deals out the windows: each is named after the smallest
hash among the shorter strings in it, which depends on its words alone. Neighbouring windows mostly share a name and
form a run. A name with several different runs is one reference block; runs with equal words need no parsing.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import Scratch, read_table, utf8
from shopstream.llm.words import slices, split_words

WINDOW = 50  # words
ANCHOR = 25  # words of the strings that name a window
CROWD = 5_000  # texts of one name that a task parses against each other; windows of others are matched one by one
CODE = 8  # bytes of a word's hash
SLICE = 4_000_000  # bytes of text looked at together
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a column, and where each text's words start."""
    words = split_words(texts)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words.distinct.cast(pa.binary()).to_pylist()), np.uint64, len(words.distinct))
    return codes[words.ids], words.starts


def _hashes(sums: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the words from each start to its end, from sums over all words before."""
    found = (sums[end] - sums[start]) * down[start]
    return (found ^ (found >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    seen = 1
    while seen < width:
        step = min(seen, width - seen)
        values = np.minimum(values[:-step], values[step:])
        seen += step
    return values


def named_runs(codes: np.ndarray, starts: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows named by the same anchor: text, name, fingerprint of the run's words, first window, how many."""
    n = len(codes)
    texts = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(texts[:n - window + 1] == texts[window - 1:]) if n >= window else np.empty(0, np.int64)
    if not len(at):
        return (np.empty(0, np.int64),) * 5
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, n))])
    down = _powers(pow(_BASE, -1, 1 << 64), n + 1)
    names = _hashes(sums, down, slice(0, n - anchor + 1), slice(anchor, n + 1))
    low = np.uint64(0xFFFFFFFF)
    place = (_least((names & ~low) | np.arange(len(names), dtype=np.uint64), window - anchor + 1)[at] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (texts[at[1:]] != texts[at[:-1]])]))
    length = np.diff(np.append(first, len(at)))
    begin = at[first]
    return (texts[begin], names[place[first]].view(np.int64),
            _hashes(sums, down, begin, begin + length + window - 1).view(np.int64), begin - starts[texts[begin]], length)


def _find_runs(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """doc_id, mark, name, words, first, n: the runs of ``docs`` (doc_id, mark, text)."""
    names = ["doc_id", "mark", "name", "words", "first", "n"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, SLICE):
                texts, *columns = named_runs(*word_codes(part.column(2)), window, anchor)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(texts)), part.column(1).take(pa.array(texts)), *map(pa.array, columns)], names)

    return docs.mapInArrow(find, "doc_id long, mark long, name long, words long, first long, n long")


def _bodies(docs: DataFrame, window: int) -> DataFrame:
    """The words of wanted runs: name, doc_id, words, n, body (word codes side by side) for docs with a list ``wanted``.

    Runs of crowded names come out as single windows, each named by its own fingerprint and without a body.
    """
    names = ["name", "doc_id", "words", "shift", "n", "body"]
    schema = pa.schema(list(zip(names, [pa.int64()] * 5 + [pa.binary()])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE):
                codes, starts = word_codes(part.column(1))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(codes)))])
                down, found = _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1), []
                for doc_id, start, wanted in zip(part.column(0).to_pylist(), starts.tolist(), part.column(2).to_pylist()):
                    for run in wanted:
                        at = start + run["first"]
                        if run["crowded"]:
                            each = np.arange(at, at + run["n"])
                            prints = _hashes(sums, down, each, each + window).view(np.int64).tolist()
                            found += [(name, doc_id, run["words"], shift, 1, None) for shift, name in enumerate(prints)]
                        else:
                            found.append((run["name"], doc_id, run["words"], 0, run["n"], codes[at:at + run["n"] + window - 1].tobytes()))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)

    return docs.select("doc_id", "text", "wanted").mapInArrow(
        cut, "name long, doc_id long, words long, shift long, n long, body binary")


class ReferenceBlock:
    """Texts of earlier documents, indexed by their suffixes in order, as far as these hold a window."""

    def __init__(self, window: int):
        self.window, self.suffixes = window, []

    def add(self, text: bytes, windows: int) -> None:
        for start in range(0, windows * CODE, CODE):
            suffix = text[start:]
            at = bisect_left(self.suffixes, suffix)
            if self.suffixes[at:at + 1] != [suffix]:
                self.suffixes.insert(at, suffix)

    def longest(self, rest: bytes) -> int:
        """Words of the longest factor that ``rest`` starts with, or 0 where that is shorter than a window."""
        at, need, best = bisect_left(self.suffixes, rest), self.window * CODE, 0
        for suffix in self.suffixes[max(0, at - 1):at + 1]:  # the longest match is next to where the text would stand
            if suffix[:need] == rest[:need]:
                n = min(len(suffix), len(rest)) // CODE
                same = np.frombuffer(suffix, np.uint64, n) == np.frombuffer(rest, np.uint64, n)
                best = max(best, n if same.all() else int(same.argmin()))
        return best

    def spans(self, text: bytes, windows: int) -> Iterator[tuple[int, int]]:
        """Duplicate windows of a text: first, how many. After a factor, the next window crosses its end."""
        at = 0
        while at < windows:
            covered = self.longest(text[at * CODE:]) - self.window + 1
            if covered > 0:
                yield at, covered
            at += max(1, covered)


def _parse(bodies: DataFrame, window: int) -> DataFrame:
    """words, doc_id, shift, n: windows of each text that an earlier text of the same name has."""
    names = ["words", "doc_id", "shift", "n"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block, waiting, last = None, None, [], None
        for batch in batches:
            found = []
            for name, doc_id, words, n, body in zip(*(c.to_pylist() for c in batch.columns)):
                if name != current:
                    current, block, waiting, last = name, ReferenceBlock(window), [], doc_id
                if doc_id != last:  # texts of one document are no reference for each other
                    for text in waiting:
                        block.add(*text)
                    waiting, last = [], doc_id
                found += [(words, doc_id, *span) for span in block.spans(body, n)]
                waiting.append((body, n))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(4)], names)

    return bodies.repartition("name").sortWithinPartitions("name", F.col("doc_id").asc_nulls_last()) \
        .select("name", "doc_id", "words", "n", "body").mapInArrow(parse, "words long, doc_id long, shift long, n long")


def _earlier(a: str, b: str) -> Column:
    """Documents without an id come after all others, and none of them is earlier than another."""
    return F.coalesce(F.col(a) < F.col(b), F.col(a).isNotNull() & F.col(b).isNull())


def earlier_windows(docs: DataFrame, scratch: Scratch, window: int, anchor: int, crowd: int) -> DataFrame:
    """doc_id, mark, first, n: stretches of windows of ``docs`` (doc_id, mark, text) that an earlier document has."""
    runs = scratch.write(_find_runs(docs, window, anchor), "runs")
    # Written first, so that the join below has no other work to do by name and can split a very common one.
    names = scratch.write(runs.groupBy("name").agg(F.count("*").alias("runs")).where("runs > 1").select("name"), "names")
    runs = scratch.write(runs.join(names, "name", "left_semi"), "shared")
    scratch.drop("runs", "names")
    texts = scratch.write(runs.groupBy("name", "words").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("earliest"),
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "mark", "first", "n")).alias("at")), "texts")
    several = texts.groupBy("name").agg(F.count("*").alias("texts")).where("texts > 1") \
        .select("name", (F.col("texts") > crowd).alias("crowded"))
    wanted = texts.join(several, "name").groupBy("at.doc_id", "at.mark").agg(
        F.collect_list(F.struct("name", "words", "at.first", "at.n", "crowded")).alias("wanted"))
    wanted = docs.join(wanted.hint("shuffle_hash"), [docs.doc_id.eqNullSafe(wanted.doc_id), docs.mark == wanted.mark]) \
        .select(docs.doc_id, "text", "wanted")
    bodies = scratch.write(_bodies(wanted, window), "bodies")
    single = bodies.where("body IS NULL")
    first = single.groupBy("name").agg(F.min("doc_id").alias("earliest"))
    single = single.join(first, "name").where(_earlier("earliest", "doc_id")).select("words", "doc_id", "shift", "n")
    partly = _parse(bodies.where("body IS NOT NULL"), window).unionByName(single)
    # The earliest document with a text loses what others had before; later ones lose all of it.
    whole = texts.where("copies > 1").select("words", F.col("earliest").alias("source"), F.lit(0).cast("long").alias("shift"),
                                             F.col("at.n").alias("length"), F.lit(True).alias("whole"))
    found = whole.unionByName(partly.select("words", F.col("doc_id").alias("source"), "shift", F.col("n").alias("length"),
                                            F.lit(False).alias("whole")))
    hit = F.when(F.col("whole"), _earlier("source", "doc_id")).otherwise(F.col("source").eqNullSafe(F.col("doc_id")))
    return runs.drop("name", "n").join(found, "words").where(hit).select(
        "doc_id", "mark", (F.col("first") + F.col("shift")).alias("first"), F.col("length").alias("n"))


def remove_earlier_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the other words, joined by a space) for each row of ``docs`` (doc_id, text).

    Every string of ``window`` words goes that also starts in a document with a smaller doc_id, whatever else is removed.
    Documents without an id come after all others. Words are split at ASCII white space; a null text has none, and
    texts shorter than a window stay whole. Repeated rows are treated alike.
    """
    scratch = Scratch(docs.sparkSession, "earlier-passages")
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    spans = earlier_windows(marked, scratch, window, anchor, crowd).groupBy("doc_id", "mark").agg(
        F.collect_set(F.struct("first", "n")).alias("spans"))
    spans = scratch.write(spans, "spans")
    scratch.drop("shared", "texts", "bodies")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(contents: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for content, found in zip(contents, spans):
            words = bytes(content).split()
            kept = np.ones(len(words), bool)
            for span in found if found is not None else ():
                kept[span["first"]:span["first"] + span["n"] + window - 1] = False
            rest = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
            rows.append((len(words), len(words) - len(rest), b" ".join(rest).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return marked.join(spans.hint("shuffle_hash"), [marked.doc_id.eqNullSafe(spans.doc_id), marked.mark == spans.mark], "left") \
        .select(marked.doc_id, cut(utf8("text"), "spans").alias("cut")).select("doc_id", "cut.*")


def documents_without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return remove_earlier_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
