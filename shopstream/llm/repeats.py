"""Removing long passages that occur elsewhere in the corpus, with a logarithmic family of suffix arrays.

A suffix matters only by its first bytes, as many as a match needs. Comparing all of them everywhere is too
much, so Spark first finds where matches can be: each suffix is named after the smallest hash among the short
strings in it, which depends on its bytes alone, and neighbouring suffixes mostly share a name, forming runs.
Equal suffixes have equal names, so runs with a name of their own are done with; runs with equal text match in
full; only the different texts that share a name go to the suffix arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import Scratch, apart_from, read_table, utf8

MATCH = 400  # bytes
PIECE = 200  # bytes of the short strings that name a suffix
CODE = 4  # bytes that stand for a word where passages are measured in words
PART = 2_000_000  # suffixes of a text looked at together
TEXTS_A_TASK = 20_000  # texts with one name that a single task compares
LOW = (1 << 24) - 1

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Prints:
    """Fingerprints of any part of a byte string, from sums over its beginning."""

    up, down = _powers(_BASE, 1), _powers(1, 1)

    def __init__(self, data: np.ndarray):
        if len(Prints.up) <= len(data):
            n = max(1 << 16, 2 * len(data))
            Prints.up, Prints.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.down[start]
        return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def named_runs(data: np.ndarray, match: int, piece: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one name: name, fingerprint of the run's text, first suffix, how many, and whether
    the string that gives the name occurs more than once in the run."""
    prints, n = Prints(data), len(data) - match + 1
    short = prints.of(slice(0, len(data) - piece + 1), slice(piece, len(data) + 1))
    place = _least((short & ~np.uint64(LOW)) | np.arange(len(short), dtype=np.uint64), match - piece + 1) & np.uint64(LOW)
    moves = np.flatnonzero(np.diff(place.view(np.int64))) + 1
    places = place[np.concatenate([[0], moves])].astype(np.int64)
    names = short[places]
    new = np.concatenate([[True], names[1:] != names[:-1]])
    first = np.concatenate([[0], moves])[new]
    ends = np.append(first[1:], n)
    again = np.diff(np.append(np.flatnonzero(new), len(new))) > 1
    return names[new], prints.of(first, ends + match - 1), first, ends - first, again


def _runs(docs: DataFrame, match: int, piece: int) -> DataFrame:
    names = ["doc_id", "mark", "name", "text", "first", "n", "again"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, content in enumerate(batch.column(2)):
                data = np.frombuffer(content.as_py(), np.uint8)
                for start in range(0, len(data) - match + 1, PART):
                    runs = named_runs(data[start:start + PART + match - 1], match, piece)
                    found.append((np.full(len(runs[0]), row), runs[0].view(np.int64), runs[1].view(np.int64),
                                  runs[2] + start, runs[3], runs[4]))
            if found:
                rows, *columns = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), *map(pa.array, columns)], names)

    return docs.mapInArrow(find, "doc_id long, mark long, name long, text long, first long, n long, again boolean")


class SuffixLevels:
    """Suffix arrays whose sizes grow geometrically.

    Suffixes are kept in the order of their first bytes' fingerprints: equal beginnings are neighbours, which is
    all that a search for matches of one length needs. A new batch is sorted, scanned against every level for
    equal beginnings, and then merged with the levels that are no larger than itself.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # prints, suffixes, matched

    @staticmethod
    def _array(prints: np.ndarray, suffixes: np.ndarray, matched: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.argsort(prints, kind="stable")
        prints, suffixes, matched = prints[order], suffixes[order], matched[order]
        same = prints[1:] == prints[:-1]
        matched[1:] |= same
        matched[:-1] |= same
        return prints, suffixes, matched

    def add(self, prints: np.ndarray, suffixes: np.ndarray) -> None:
        if not len(prints):
            return
        new = self._array(prints, suffixes, np.zeros(len(prints), bool))
        for level in self.levels:
            for a, b in ((new, level), (level, new)):
                at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
                a[2][:] |= b[0][at] == a[0]
        while self.levels and len(self.levels[-1][0]) <= len(new[0]):
            new = self._array(*map(np.concatenate, zip(self.levels.pop(), new)))
        self.levels.append(new)

    def matches(self) -> np.ndarray:
        """All suffixes with a match, in order."""
        return np.sort(np.concatenate([s[m] for _, s, m in self.levels])) if self.levels else np.empty(0, np.int64)


def _compare(texts: DataFrame, match: int) -> DataFrame:
    """For texts (name, text, body, share, shares): the parts of each, in suffixes, that match another suffix."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, names, starts, end = SuffixLevels(), [], [], 0
        for batch in batches:
            new, suffixes = [], []
            for name, text, body, share, shares in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(body, np.uint8)
                n = len(data) - match + 1
                prints = Prints(data).of(slice(0, n), slice(match, len(data) + 1))
                own = np.flatnonzero(prints % np.uint64(shares) == share)
                new.append(prints[own])
                suffixes.append(own + end)
                names.append((name, text))
                starts.append(end)
                end += n + 1  # so that suffixes of two texts are never neighbours
            if new:
                levels.add(np.concatenate(new), np.concatenate(suffixes))
        found = levels.matches()
        if len(found):
            cut = np.flatnonzero(np.diff(found) > 1)
            first, last = found[np.concatenate([[0], cut + 1])], found[np.append(cut, len(found) - 1)]
            own = np.searchsorted(starts, first, "right") - 1
            for part in range(0, len(own), 100_000):
                at = slice(part, part + 100_000)
                name, text = zip(*(names[i] for i in own[at]))
                offset = np.array(starts)[own[at]]
                yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(text), pa.array(first[at] - offset),
                                                  pa.array(last[at] - first[at] + 1)], ["name", "text", "shift", "length"])

    return texts.select("name", "text", "body", "share", "shares").mapInArrow(
        search, "name long, text long, shift long, length long")


def repeated_suffixes(docs: DataFrame, match: int, piece: int) -> DataFrame:
    """doc_id, mark, first, n: stretches of suffixes of ``docs`` (doc_id, mark, content) with a match elsewhere."""
    scratch = Scratch(docs.sparkSession, "suffixes")
    runs = scratch.write(_runs(docs, match, piece), "runs")
    shared = runs.groupBy("name").agg(F.count("*").alias("runs"), F.bool_or("again").alias("twice")) \
        .filter("runs > 1 OR twice").select("name")
    runs = scratch.write(runs.join(shared, "name", "left_semi"), "shared")
    scratch.drop("runs")
    texts = runs.groupBy("name", "text", "n").agg(
        F.count("*").alias("copies"), F.bool_or("again").alias("again"),
        F.min(F.struct("doc_id", "mark", "first")).alias("at"))
    texts = scratch.write(texts, "texts")
    open_names = texts.groupBy("name").agg(F.count("*").alias("texts"), F.bool_or("again").alias("twice")) \
        .filter("texts > 1 OR twice").select("name", F.ceil(F.col("texts") / TEXTS_A_TASK).cast("int").alias("shares"))
    wanted = texts.join(open_names, "name").groupBy("at.doc_id", "at.mark").agg(
        F.collect_list(F.struct("name", "text", "at.first", "n", "shares")).alias("wanted"))
    bodies = docs.join(wanted.hint("shuffle_hash"), [docs.doc_id.eqNullSafe(wanted.doc_id), docs.mark == wanted.mark]) \
        .select(F.explode(F.transform("wanted", lambda w: F.struct(
            w["name"].alias("name"), w["text"].alias("text"), w["shares"].alias("shares"),
            F.substring("content", w["first"].cast("int") + 1, w["n"].cast("int") + match - 1).alias("body")))).alias("t")) \
        .select("t.*", F.explode(F.sequence(F.lit(0), F.col("t.shares") - 1)).alias("share")) \
        .repartition("name", "share")
    partly = _compare(bodies, match)
    whole = texts.filter("copies > 1").select("name", "text", F.lit(0).cast("long").alias("shift"), F.col("n").alias("length"))
    spans = scratch.write(runs.join(whole.unionByName(partly), ["name", "text"]).select(
        "doc_id", "mark", (F.col("first") + F.col("shift")).alias("first"), F.col("length").alias("n")), "spans")
    scratch.drop("shared", "texts")
    return spans


def _cut(content: bytes, spans: list | None, match: int) -> tuple[bytes, int, int]:
    """Content without the bytes of the spans' suffixes, how many went, and in how many stretches."""
    if spans is None or not len(spans):
        return content, 0, 0
    kept, end, stretches = [], 0, 0
    for first, n in sorted((s["first"], s["n"]) for s in spans):
        if first > end or not stretches:
            kept.append(content[end:first])
            stretches += 1
        end = max(end, first + n + match - 1)
    kept.append(content[end:])
    rest = b"".join(kept)
    return rest, len(content) - len(rest), stretches


def _word_codes(text: str) -> Column:
    """Hashes of a text's words, side by side, so that equal stretches of words are equal strings."""
    @F.pandas_udf("binary")
    def codes(contents: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(xxhash.xxh32_digest, bytes(c).split())) for c in contents], dtype=object)

    return codes(utf8(text))


def _word_spans(content: bytes, spans: list, words: int, match: int) -> list[dict]:
    """Repeated stretches of word codes as spans of the content, in suffixes of ``match`` bytes."""
    places, found = [m.span() for m in re.finditer(rb"\S+", content)], []
    for span in spans:
        first, last = -(-span["first"] // CODE), (span["first"] + span["n"] - 1) // CODE  # suffixes that begin with a word
        if first <= last:
            start, end = places[first][0], places[last + words - 1][1]
            found.append({"first": start, "n": end - start - match + 1})
    return found


def remove_repeats(docs: DataFrame, match: int = MATCH, piece: int = PIECE, words: int | None = None) -> DataFrame:
    """Cut every string of ``match`` bytes that starts anywhere else, too, out of ``docs`` (doc_id, text, ...).

    Keeps all columns and adds kept (the remaining bytes), n_bytes, n_removed and n_spans. All copies of a
    passage go, overlapping ones within a document as well. Texts shorter than a match stay whole. With ``words``,
    every stretch of that many words that occurs anywhere else goes too, however few bytes it has.
    """
    marked = docs.withColumn("mark", F.xxhash64("text"))
    spans = repeated_suffixes(marked.select("doc_id", "mark", utf8("text").alias("content")), match, piece) \
        .withColumn("by_word", F.lit(False))
    if words:
        scratch = Scratch(docs.sparkSession, "word-codes")
        coded = scratch.write(marked.select("doc_id", "mark", _word_codes("text").alias("content")), "codes")
        spans = spans.unionByName(repeated_suffixes(coded, CODE * words, CODE * (words // 2)).withColumn("by_word", F.lit(True)))
        scratch.drop("codes")
    spans = spans.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("first", "n", "by_word")).alias("spans"))

    def cut_one(content: bytes, spans: list | None) -> tuple[bytes, int, int]:
        by_word = [s for s in spans if s["by_word"]] if spans is not None else []
        if by_word:
            spans = [s for s in spans if not s["by_word"]] + _word_spans(content, by_word, words, match)
        return _cut(content, spans, match)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(contents: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_one(bytes(c), s) for c, s in zip(contents, spans)], columns=["kept", "n_removed", "n_spans"])

    found = marked.join(spans.hint("shuffle_hash"), [marked.doc_id.eqNullSafe(spans.doc_id), marked.mark == spans.mark], "left")
    return found.select(*(marked[c] for c in docs.columns), F.octet_length(utf8("text")).cast("long").alias("n_bytes"),
                        cut(utf8("text"), "spans").alias("cut")).select(*docs.columns, "n_bytes", "cut.*")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_bytes") - F.col("n_removed")).alias("kept_bytes"))


def cut_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages, also those of ``words`` words, cut out; a character cut in half becomes U+FFFD."""
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return apart_from(docs, ["doc_id", "text"], lambda rows: remove_repeats(rows, words=words).withColumn("text", text))
