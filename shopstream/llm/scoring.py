"""Scoring whole documents with a language model trained on the corpus itself.

Spark counts all words of the training documents. The counts give the plain baseline, start the recurrent model,
and fix the probabilities of words too rare for it. Every task then trains the model on its own documents and the
weights are averaged, so training gathers from the whole corpus and grows with it. The most frequent words
travel to the tasks as a bounded table; the counts of rarer ones are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import read_table, stage
from shopstream.llm.recurrent import Model, log_probabilities, train
from shopstream.llm.words import Words, slices, split_words

END = "\n"  # closes every document; never part of a word
CLASSES, CLASS_WORDS, OPEN_CLASSES = 32, 32, 32
TABLE_WORDS = 200_000  # words whose counts travel to the tasks
FOLDS, HELD_OUT = 10, 0
CHUNK_BYTES = 12_000_000


def fold(doc_id: str = "doc_id") -> Column:
    """Which tenth of the documents a document belongs to; fold 0 is held out, and holds rows without an id."""
    return (F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS).cast("int")


def _open_class(words: pa.Array) -> np.ndarray:
    """Open class of each word, by its last byte: endings tell languages and kinds of text apart."""
    ends = pc.binary_slice(words.cast(pa.binary()), -1, None) if len(words) else pa.array([], pa.binary())
    return np.frombuffer(b"".join(ends.to_pylist()), np.uint8).astype(np.int64) % OPEN_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """word and count over all lower-cased words and document ends of ``docs`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, CHUNK_BYTES):
                words = split_words(pc.ascii_lower(part.column(0)))
                counts = np.bincount(words.ids, minlength=len(words.distinct))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([words.distinct, pa.array([END])]), pa.array(np.append(counts, part.num_rows))],
                    ["word", "count"])

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Table:
    """The frequent words with their counts, most frequent first after the document end."""

    def __init__(self, words: pa.Array, counts: np.ndarray, mass: np.ndarray):
        self.words, self.counts, self.mass = words, counts, mass

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table (-1: none) and the model's symbol of each word."""
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        closed = CLASSES * CLASS_WORDS
        return place, np.where((place >= 0) & (place < closed), place, closed + _open_class(words))

    def documents(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Table places and symbols of all tokens, ends included, and each document's number of tokens."""
        place, symbol = self.symbols(words.distinct)
        end = self.symbols(pa.array([END]))
        return (np.insert(place[words.ids], words.starts[1:], end[0][0]),
                np.insert(symbol[words.ids], words.starts[1:], end[1][0]), words.counts() + 1)


def _word_table(counts: DataFrame) -> Table:
    closed = CLASSES * CLASS_WORDS
    top = counts.orderBy(F.col("word") != END, F.desc("count"), "word").limit(TABLE_WORDS).toArrow()
    words, numbers = pa.array(top["word"].to_pylist(), pa.string()), top["count"].to_numpy()
    modelled = words[:closed]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.filter(pc.invert(pc.is_in(batch.column(0), modelled)))
            mass = np.bincount(_open_class(rest.column(0)), rest.column(1).to_numpy() + 0.1, OPEN_CLASSES).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(OPEN_CLASSES)), pa.array(mass)], ["kind", "mass"])

    mass = np.full(OPEN_CLASSES, 0.1)  # for words never seen
    for row in counts.select("word", "count").mapInArrow(weigh, "kind long, mass double").groupBy("kind").sum("mass").toLocalIterator():
        mass[row[0]] += row[1]
    return Table(words, numbers, mass)


def _start(table: Table) -> Model:
    known = np.zeros(CLASSES * CLASS_WORDS)
    known[:len(table.counts)] = table.counts[:len(known)]
    return Model(np.concatenate([known, table.mass]), CLASSES, CLASS_WORDS)


def fit_model(docs: DataFrame, table: Table) -> Model:
    """Train on ``docs`` (text): one pass in every task over its own rows, then the mean weighted by tokens."""
    start = _start(table)
    shapes = {k: v.shape for k, v in start.weights.items()}

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tokens = start, 0
        for batch in batches:
            for part in slices(batch, 0, CHUNK_BYTES):
                _, symbols, lengths = table.documents(split_words(pc.ascii_lower(part.column(0))))
                train(model, symbols, lengths)
                tokens += len(symbols)
        if tokens:
            weights = np.concatenate([w.ravel() for w in model.weights.values()]).astype(np.float64) * tokens
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([weights.tobytes()])], ["tokens", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, total = 0, 0.0
        for batch in batches:
            for n, weights in zip(batch.column(0), batch.column(1)):
                tokens, total = tokens + n.as_py(), total + np.frombuffer(weights.as_py())
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([total.tobytes()])], ["tokens", "weights"])

    schema = "tokens long, weights binary"
    trained = docs.select("text").mapInArrow(fit, schema)
    groups = math.isqrt(docs.rdd.getNumPartitions()) + 1
    tokens, total = 0, 0.0
    for row in trained.repartition(groups).mapInArrow(add, schema).toLocalIterator():
        tokens, total = tokens + row.tokens, total + np.frombuffer(row.weights)
    if tokens:
        cuts = np.cumsum([math.prod(s) for s in shapes.values()])[:-1]
        start.weights = {k: w.reshape(s).astype(np.float32) for (k, s), w in zip(shapes.items(), np.split(total / tokens, cuts))}
    return start


def _score_rows(docs: DataFrame, table: Table, model: Model) -> DataFrame:
    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare"]
    log_counts, log_mass = np.log10(table.counts + 0.1), np.log10(table.mass)
    closed = CLASSES * CLASS_WORDS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, 1, CHUNK_BYTES):
                words = split_words(pc.ascii_lower(part.column(1)))
                place, symbols, lengths = table.documents(words)
                first, known = np.cumsum(lengths) - lengths, place >= 0
                log_count = np.where(known, log_counts[place] if len(log_counts) else 0.0, 0.0)
                log = log_probabilities(model, symbols, lengths) / math.log(10)
                is_open = symbols >= closed
                log += np.where(is_open, log_count - log_mass[np.maximum(symbols - closed, 0)], 0.0)
                rare = np.flatnonzero(~known)
                doc = np.searchsorted(first, rare, "right") - 1
                at = pa.array(np.searchsorted(doc, np.arange(len(lengths) + 1)).astype(np.int32))
                # Places of rare tokens among the words: every document before them adds one end. A document end
                # itself is rare only where there is nothing to learn from.
                text = pa.array([END] * len(rare)) if not len(table.counts) else words.distinct.take(pa.array(words.ids[rare - doc]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(lengths))), part.column(0), pa.array(lengths),
                    pa.array(np.add.reduceat(known.astype(np.int64), first)), pa.array(np.add.reduceat(log_count, first)),
                    pa.array(np.add.reduceat(log, first)), pa.ListArray.from_arrays(at, text)], names)
                row += len(lengths)

    return docs.select("doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<string>")


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text in ``docs`` (doc_id, text), learnt from nine tenths of the rows.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word frequencies alone) and score. An
    empty or null text consists of its end. The word counts and the model both learn from all training rows.
    """
    training = docs.filter(fold() != HELD_OUT)
    counts = stage(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    table = _word_table(counts)
    model = fit_model(training, table)
    rows = stage(_score_rows(docs, table, model), "document-scores")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left") \
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("rare_log"),
                            F.count("count").alias("rare_known"))
    rest = F.coalesce("rare_log", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", (fold() == HELD_OUT).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * math.log10(total + 0.1 * (distinct + 1))).alias("base_score"),
        (F.col("score") + rest).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a model of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"))
