"""Word groups that occur together far more often than their parts would by chance, per language.

Phrases grow word by word, best first. A phrase can never score higher than its own count over that of its first word,
times the highest score, and no longer phrase with that beginning can either. So pairs are counted first. Then each
round takes a lowest score per language, grows only the pairs whose bound reaches it, and stops for the languages where
enough phrases above that score survive: nothing left out could still enter the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.common import Scratch, read_table
from shopstream.llm.words import slices, split_words

TOP = 2000  # phrases a language
LEAST = 10  # occurrences of a phrase
COVERED = 50  # a phrase goes if a longer one has this percentage of its occurrences
BEST = 1_000_000  # the score of words that never occur apart
SLICE = 1_000_000  # bytes of text looked at together
STOP = "."  # stands between words that no phrase joins
SLOT_BITS, BLOCK_BITS = 24, 16  # size of the table of pairs that tasks hold, whatever the corpus: 16 MB
KNOWN, GROWS, RUNS = 1, 2, 4  # pairs that are frequent, that longer phrases may start with, and that may enter the list
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _codes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def _slots(langs: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places of pairs in the table, from the hashes of their language and words."""
    return ((langs * _MIX[0] + first * _MIX[1] + second) * _MIX[2] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class _Phrases:
    """Words of a slice of texts, with their languages, and where two neighbours belong to one phrase."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[.,;:!?\n\x0b\x0c\r]+", f" {STOP} ")
        words, coded = split_words(plain), langs.dictionary_encode()
        self.words, self.langs = words.distinct, coded.dictionary
        text = np.repeat(np.arange(len(texts)), words.counts())
        real = ~np.isin(words.ids, np.flatnonzero(pc.equal(words.distinct, STOP).to_numpy(zero_copy_only=False)))
        self.lang, self.ids, self.real = coded.indices.to_numpy()[text].astype(np.int64), words.ids.astype(np.int64), real
        self.joined = real[1:] & real[:-1] & (text[1:] == text[:-1])

    def counted(self, at: np.ndarray, size: int) -> tuple[list[pa.Array], np.ndarray]:
        """Distinct phrases of ``size`` words that start at ``at``: language and words, and how often each occurs."""
        keys = self.lang[at]
        for step in range(size):  # numbered again after each word, so that the keys stay small
            _, first, keys = np.unique(keys * (len(self.words) + 1) + self.ids[at + step], return_index=True, return_inverse=True)
        at = at[first]
        return [self.langs.take(pa.array(self.lang[at])), *(self.words.take(pa.array(self.ids[at + step])) for step in range(size))], \
            np.bincount(keys, minlength=len(first))


def _count_pairs(texts: DataFrame) -> DataFrame:
    """lang, first, second, n: words (without a second) and pairs in parts of ``texts`` (lang, text)."""
    names = ["lang", "first", "second", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE):
                phrases = _Phrases(part.column(0), part.column(1))
                (lang, word), n = phrases.counted(np.flatnonzero(phrases.real), 1)
                yield pa.RecordBatch.from_arrays([lang, word, pa.nulls(len(n), pa.string()), pa.array(n)], names)
                found, n = phrases.counted(np.flatnonzero(phrases.joined), 2)
                yield pa.RecordBatch.from_arrays([*found, pa.array(n)], names)

    return texts.mapInArrow(count, "lang string, first string, second string, n long")


def _count_triples(texts: DataFrame, table: Broadcast) -> DataFrame:
    """lang, first, second, third, n: phrases that grow from a pair on the frontier, or could cover one in the running."""
    names = ["lang", "first", "second", "third", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            for part in slices(batch, 1, SLICE):
                phrases = _Phrases(part.column(0), part.column(1))
                words, langs = _codes(phrases.words)[phrases.ids], _codes(phrases.langs)[phrases.lang]
                pairs = np.where(phrases.joined, flags[_slots(langs[:-1], words[:-1], words[1:])], 0)
                left, right = pairs[:-1], pairs[1:]
                at = np.flatnonzero((left & right & KNOWN) & ((left & GROWS) // GROWS | (right & RUNS) // RUNS))
                found, n = phrases.counted(at, 3)
                yield pa.RecordBatch.from_arrays([*found, pa.array(n)], names)

    return texts.mapInArrow(count, "lang string, first string, second string, third string, n long")


def _pair_table(pairs: DataFrame) -> Broadcast:
    """Flags of all pairs (lang, first, second, flags) in a table of fixed size.

    Pairs that share a place share their flags. That only makes tasks count a phrase too many, never one too few.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots(*(_codes(batch.column(i)) for i in range(3)))
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column(3)], ["slot", "flags"])

    places = pairs.select("lang", "first", "second", "flags").mapInArrow(place, "slot long, flags int") \
        .groupBy("slot").agg(F.bit_or("flags").alias("flags"))
    blocks = places.groupBy(F.shiftright("slot", BLOCK_BITS)).agg(
        F.collect_list("slot").alias("slots"), F.collect_list("flags").alias("flags"))
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    for row in blocks.toLocalIterator():
        table[row["slots"]] = row["flags"]
    return pairs.sparkSession.sparkContext.broadcast(table.tobytes())


def _score(a: str, left: str, right: str) -> Column:
    """The highest score times a * a / (left * right), rounded down, in whole numbers of up to 38 digits."""
    a, left, right = (f"CAST({x} AS DECIMAL(18, 0))" for x in (a, left, right))
    return F.expr(f"({BEST} * ({a} * {a})) DIV ({left} * {right})")


def _scored_pairs(counts: DataFrame, least: int) -> DataFrame:
    """lang, first, second, a, l, r, score of all frequent pairs."""
    words = counts.where(F.col("second").isNull() & (F.col("n") >= least))
    pairs = counts.where(F.col("second").isNotNull()).withColumnRenamed("n", "a")
    return pairs.join(words.select("lang", "first", F.col("n").alias("l")), ["lang", "first"]) \
        .join(words.select("lang", F.col("first").alias("second"), F.col("n").alias("r")), ["lang", "second"]) \
        .withColumn("score", _score("a", "l", "r"))


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Frequent phrases of three words by their lowest-scoring cut: after the first word, then after the second."""
    start = pairs.select("lang", "first", "second", F.col("a").alias("start_n"), F.col("l").alias("first_n"))
    end = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("end_n"),
                       F.col("r").alias("last_n"))
    cut = lambda k, left, right: F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"),
                                          F.col(right).alias("r"))
    return triples.withColumnRenamed("n", "a").join(start, ["lang", "first", "second"]).join(end, ["lang", "second", "third"]) \
        .withColumn("cut", F.least(cut(1, "first_n", "end_n"), cut(2, "start_n", "last_n"))) \
        .select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")


def _uncovered(pairs: DataFrame, triples: DataFrame, covered: int) -> DataFrame:
    """Pairs that no longer phrase stands for."""
    longest = triples.select("lang", F.explode(F.array(F.struct("first", "second"), F.struct(
        F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "n") \
        .groupBy("lang", "pair.first", "pair.second").agg(F.max("n").alias("longer"))
    return pairs.join(longest, ["lang", "first", "second"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))) \
        .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", "score")


def _first_ones(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank; parts of a language are cut down before they meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    few = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, covered: int = COVERED) -> DataFrame:
    """The best phrases of two and three words in each language of ``docs`` (lang, text).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts where they are cut), n (words of the
    language) and score: 1,000,000 * a * a / (l * r), rounded down, at the cut where that is lowest. Phrases need ``least``
    occurrences, never cross punctuation or a line's end, and go where a longer one has ``covered`` percent of their
    occurrences. Ties go by occurrences, then by the phrase. A-Z count as a-z; a null text is empty, a null
    language is "und". Repeated rows count each time. Languages with fewer phrases give fewer rows.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = scratch.write(_count_pairs(texts).groupBy("lang", "first", "second").agg(F.sum("n").alias("n")).where(
        F.col("second").isNull() | (F.col("n") >= least)), "counts")
    totals = scratch.write(counts.where("second IS NULL").groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    pairs = scratch.write(_scored_pairs(counts, least), "pairs")
    scratch.drop("counts")
    reached = Window.partitionBy("lang").orderBy(F.desc("score"))  # at most one row for each possible score
    steps = scratch.write(pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))
                          .select("lang", "score", F.sum("n").over(reached).alias("reached")), "steps")

    found, open_ones, reach = [], totals.select("lang"), 2 * top
    while not open_ones.isEmpty():
        tried = len(found)
        lowest = steps.where(F.col("reached") >= reach).groupBy("lang").agg(F.max("score").alias("lowest"))
        lowest = scratch.write(open_ones.join(lowest, "lang", "left").select("lang", F.coalesce("lowest", F.lit(0)).alias("lowest")),
                               f"lowest-{tried}")
        own = pairs.join(lowest, "lang")
        runs = F.col("score") >= F.col("lowest")
        table = _pair_table(own.withColumn("flags", (
            F.lit(KNOWN) + F.when(BEST * F.col("a") >= F.col("lowest") * F.col("l"), GROWS).otherwise(0)
            + F.when(runs, RUNS).otherwise(0)).cast("int")))
        triples = _count_triples(texts.join(lowest, "lang", "left_semi"), table)
        triples = scratch.write(triples.groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least),
                                f"triples-{tried}")
        table.unpersist()
        phrases = _uncovered(own.where(runs), triples, covered).unionByName(
            _scored_triples(triples, pairs).join(lowest, "lang").where(runs).drop("lowest"))
        phrases = scratch.write(_first_ones(phrases, top), f"phrases-{tried}")
        enough = phrases.groupBy("lang").agg(F.count("*").alias("phrases")).where(F.col("phrases") >= top)
        settled = scratch.write(lowest.join(enough, "lang", "left").where("phrases IS NOT NULL OR lowest = 0").select("lang"),
                                f"settled-{tried}")
        found.append(phrases.join(settled, "lang", "left_semi"))
        open_ones, reach = lowest.join(settled, "lang", "left_anti").select("lang"), 4 * reach
        scratch.drop(f"triples-{tried}")
    scratch.drop("pairs", "steps")
    if not found:
        return docs.sparkSession.createDataFrame([], RESULT)
    return reduce(DataFrame.unionByName, found).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


RESULT = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
