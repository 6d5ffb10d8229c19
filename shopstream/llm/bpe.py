"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A word is an array of parts, at first one per byte, and encoding it is a fold: each step joins the neighbours whose
union has the lowest rank, which a literal map of token pairs gives. Words that are tokens themselves need no fold. Of
the others, the most frequent distinct words of the corpus are folded once and looked up from then on; rarer ones are
folded where they stand.
"""

from __future__ import annotations

import base64
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import read_table, stage, tokenizer_path
from shopstream.llm.words import slices

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_TIKTOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

KNOWN_WORDS = 400_000  # at most so many frequent words travel to the tasks with their token ids
LONG = 1000  # words of more characters go to tiktoken, as folding takes quadratic time
COUNTED_WORDS = 500_000  # a task passes its word counts on when it holds so many
SLICE = 16 << 20  # bytes of text whose words are split at a time
TOKEN = (1 << 32) - 1  # the bits of a part that hold its token id
WIDE = b"\xf0"  # begins every letter and number above U+FFFF in UTF-8
NO_UNION = (1 << 31) - 1  # the rank of two parts that do not join
GAP = (-1,)  # stands for a word that is yet to be folded, and for the end of a text


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _pattern(letters: str, numbers: str) -> str:
    """Contractions, words, numbers, other signs (each with a space before it), white space."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACE}{letters}{numbers}]+"
            rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


@cache
def _splitters() -> tuple[Callable, Callable]:
    """Two ways to split a text: for letters and numbers up to U+FFFF, and for all, which takes twice as long."""
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    short = ["".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(rf"\p{{{kind}}}+", plane)) for kind in "LN"]
    return re.compile(_pattern(*short)).findall, regex.compile(_pattern(r"\p{L}", r"\p{N}")).findall


def split_text(text: str) -> list[str]:
    """The words of a text, white space and signs included, which are encoded one by one."""
    short, full = _splitters()
    return (full if WIDE in text.encode() else short)(text)


def _bind(value: Column, use) -> Column:
    """Compute ``value`` once and use it several times; a large literal is then in the plan only once."""
    return F.transform(F.array(value), use)[0]


def pair_ranks(tokens: dict[bytes, int]) -> Column:
    """The literal map from two neighbouring tokens to the token that they join to.

    As Spark searches the keys of a map one after the other, it is an array: the union of two tokens lies at the left
    one's start plus the right one. Starts are chosen so that unions fill each other's gaps, and each union has its left
    token in front, which tells whose it is.
    """
    rights = defaultdict(dict)
    for token, rank in tokens.items():
        for cut in range(1, len(token)):
            left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
            if left is not None and right is not None:
                rights[left][right] = rank
    starts, unions, taken = {}, {}, 0  # bit i of taken: place i is taken
    for left, row in sorted(rights.items(), key=lambda item: -len(item[1])):
        clashes = 0  # bit i: some union would fall on a taken place if the row started at i
        for right in row:
            clashes |= taken >> right
        starts[left] = start = (~clashes & (clashes + 1)).bit_length() - 1
        for right, rank in row.items():
            taken |= 1 << start + right
            unions[start + right] = left << 32 | rank
    table = {name: [places.get(i) for i in range(max(places, default=-1) + 1)] for name, places in (("starts", starts), ("unions", unions))}
    return F.from_json(F.lit(json.dumps(table)), "struct<starts: array<int>, unions: array<bigint>>")


def fold_word(letters: Column, ranks: Column) -> Column:
    """Token ids of one word, given as ``_letters`` gives it.

    Each part is one number: above, the rank of its union with the next part, below, its token id. So the smallest
    number is the next merge, which looks up no more than the two unions that it changes. A token's id is its rank.
    A merge of the first two parts puts a null before them, which later merges pass over.
    """
    def part(token: Column, after: Column) -> Column:
        union = F.get(ranks["unions"], (F.get(ranks["starts"], token.cast("int")) + after).cast("int"))
        rank = union.bitwiseXOR(F.shiftleft(token, 32))  # a large number if the union is another token's
        return F.shiftleft(F.least(rank, F.lit(NO_UNION).cast("bigint")), 32) + token  # least() passes over null

    def token(parts: Column, at: Column) -> Column:
        return F.get(parts, at).bitwiseAND(TOKEN)

    def merge(parts: Column, at: Column) -> Column:
        joined = F.shiftright(F.get(parts, at - 1), 32)
        return F.concat(
            F.slice(parts, F.lit(1), F.greatest(at - 2, F.lit(0))),
            F.array(part(token(parts, at - 2), joined), part(joined, token(parts, at + 1))),
            F.slice(parts, at + 2, F.size(parts)))

    def step(parts: Column, _: Column) -> Column:
        lowest = F.array_min(parts)
        return F.when(lowest >= NO_UNION << 32, parts).otherwise(
            _bind(F.array_position(parts, lowest).cast("int"), lambda at: merge(parts, at)))

    merges = F.slice(letters, F.lit(2), F.size(letters))  # as many as there can be
    return F.array_compact(F.transform(F.aggregate(merges, letters, step), lambda p: p.bitwiseAND(TOKEN).cast("int")))


def byte_parts(tokens: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The token of each byte, and the rank of each two bytes' union."""
    unions = np.full((256, 256), NO_UNION, np.int64)
    for token, rank in tokens.items():
        if len(token) == 2:
            unions[token[0], token[1]] = rank
    return np.array([tokens[bytes([b])] for b in range(256)], np.int64), unions


def _letters(words: list[bytes], single: np.ndarray, unions: np.ndarray) -> pa.ListArray:
    """Each word as the parts that its bytes are, from the tables of ``byte_parts``."""
    ends = np.cumsum([0, *map(len, words)], dtype=np.int32)
    flat = np.frombuffer(b"".join(words) + b"\0", np.uint8)
    ranks = unions[flat[:-1], flat[1:]]
    ranks[ends[1:][np.diff(ends) > 0] - 1] = NO_UNION
    return pa.ListArray.from_arrays(ends, ranks << 32 | single[flat[:-1]])


def frequent_words(docs: DataFrame, tokens: dict[bytes, int], ranks: Column, n: int) -> dict[str, tuple]:
    """At most ``n`` distinct words of ``docs`` (text) that are no tokens, the most frequent ones, with their token ids.

    Words are taken by steps of frequency, so that no task has to sort them all.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        found = [word for word in counts if len(word) <= LONG and word.encode() not in tokens]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(map(counts.get, found), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for batch in batches:
            for part in slices(batch, 0, SLICE):
                for text in part.column(0):
                    counts.update(split_text(text.as_py() or ""))
                    if len(counts) > COUNTED_WORDS:
                        yield rows(counts)
                        counts.clear()
        yield rows(counts)

    tables = byte_parts(tokens)
    letters = F.arrow_udf(lambda words: _letters([w.as_py().encode() for w in words], *tables), "array<bigint>")
    words = stage(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                  .withColumn("step", F.floor(4 * F.log2("n"))), "word-counts")
    lowest, total = None, 0
    for step, size in words.groupBy("step").count().orderBy(F.desc("step")).toLocalIterator():  # some 250 steps at most
        total += size
        if total > n:
            break
        lowest = step
    if lowest is None:
        return {}
    folded = words.filter(F.col("step") >= lowest).repartition("word").select("word", letters("word").alias("letters")) \
        .select("word", _bind(ranks, lambda table: fold_word(F.col("letters"), table)).alias("ids")).toArrow()
    return dict(zip(folded["word"].to_pylist(), map(tuple, folded["ids"].to_pylist())))


class _Lookup(dict):
    """Token ids by word. A word that is not there leaves a gap and is noted, unless it is too long to be folded."""

    def __init__(self, known: dict[str, tuple], tokens: dict[bytes, int]):
        super().__init__(known)
        self.tokens, self.unknown = tokens, []

    @cached_property
    def coder(self):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=SPLIT_TIKTOKEN, mergeable_ranks=self.tokens, special_tokens={})

    def __missing__(self, word: str) -> tuple:
        if len(word) > LONG:
            return tuple(self.coder.encode_ordinary(word))
        self.unknown.append(word.encode())
        return GAP


def _known_parts(texts: pa.Array, tables: tuple, known: dict[str, tuple], tokens: dict[bytes, int]) -> pa.Array:
    """Each text as parts: the ids of known words, then the letters of an unknown one (none at the text's end)."""
    look_up = _Lookup(known, tokens)
    ids, gaps = [np.empty(0, np.int32)], [0]
    for text in texts:
        ids.append(np.fromiter(chain(chain.from_iterable(map(look_up.__getitem__, split_text(text.as_py() or ""))), GAP), np.int32))
        gaps.append(len(look_up.unknown) + len(gaps))
    flat = np.concatenate(ids)
    places = np.flatnonzero(flat < 0)
    before = np.concatenate([[0], places - np.arange(len(places))]).astype(np.int32)
    rest = np.full(len(places), b"", object)
    inside = np.ones(len(places), bool)
    inside[np.array(gaps[1:], int) - 1] = False
    rest[inside] = look_up.unknown
    parts = pa.StructArray.from_arrays([pa.ListArray.from_arrays(before, flat[flat >= 0]), _letters(list(rest), *tables)],
                                       ["ids", "letters"])
    return pa.ListArray.from_arrays(np.array(gaps, np.int32), parts)


def encode(docs: DataFrame, rank_file: str, known_words: int = KNOWN_WORDS) -> DataFrame:
    """``docs`` (text, ...) with token_ids, as the tiktoken library gives them without special tokens.

    A null or empty text has no tokens. The ``known_words`` most frequent words are folded once, others at each place.
    """
    tokens = read_ranks(rank_file)
    ranks = pair_ranks(tokens)
    whole = {word: (rank,) for token, rank in tokens.items() if (word := token.decode(errors="ignore")).encode() == token}
    known = docs.sparkSession.sparkContext.broadcast((frequent_words(docs, tokens, ranks, known_words) | whole, tokens))
    tables = byte_parts(tokens)
    parts = F.arrow_udf(lambda texts: _known_parts(texts, tables, *known.value), "array<struct<ids: array<int>, letters: array<bigint>>>")
    return docs.withColumn("token_ids", parts("text")).withColumn("token_ids", _bind(ranks, lambda table: F.flatten(F.transform(
        "token_ids", lambda part: F.when(F.size(part["letters"]) == 0, part["ids"])
        .otherwise(F.concat(part["ids"], fold_word(part["letters"], table)))))))


def decode(ids: str | Column, rank_file: str) -> Column:
    """The bytes that an array of token ids stands for."""
    tokens = read_ranks(rank_file)
    pieces = F.from_json(F.lit(json.dumps([t.hex() for t in sorted(tokens, key=tokens.get)])), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("token_ids", ranks), 256).alias("decoded_sha256"))
