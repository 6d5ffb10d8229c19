"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the binary digits of n (as many of the
maximum length as fit, then the powers of two of the remainder). Every piece is a sequence of its
own, so no sequence crosses a document and none needs padding; sequences of one length form a
bucket, from which training takes its batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import read_table, tokenizer_path
from shopstream.llm.word_tokens import WordIds
from shopstream.llm.words import slices

MAX_TOKENS = 4096
END_OF_DOCUMENT = 2
CHUNK_BYTES = 4_000_000  # text tokenized at a time

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("token_ids", pa.binary())])


def binary_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens, longest first: powers of two up to ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, model: str, end_id: int = END_OF_DOCUMENT, longest: int = MAX_TOKENS) -> DataFrame:
    """Cut every row of ``docs`` (doc_id, text) into sequences of power-of-two length.

    ``model`` is the tokenizer's JSON, ``end_id`` closes every document, ``longest`` is a power of
    two. One row per piece: doc_id, start (tokens of the document before it), length, doc_tokens,
    token_ids (little-endian unsigned 32-bit), sequence_id and offset. sequence_id sorts equal lengths
    together; it is unique, and the same when a lost task runs again. A null or empty text is one
    sequence with the end id. Null and repeated doc_ids are packed row by row.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(model), end_id.to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch, 1, CHUNK_BYTES):
                tokens, starts = words.encode(part.column(1))
                rows = []
                for i, key in enumerate(part.column(0).to_pylist()):
                    packed = tokens[starts[i]:starts[i + 1]].tobytes() + end
                    start, total = 0, len(packed) // 4
                    for n in binary_lengths(total, longest):
                        rows.append((key, start, n, total, packed[4 * start:4 * (start + n)]))
                        start += n
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, token_ids binary")
    bucket = F.log2("length").cast("long")
    return cut.withColumn("sequence_id", bucket * F.lit(1 << 58) + F.monotonically_increasing_id()) \
        .withColumn("offset", F.lit(0).cast("long"))


def read_model(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into training sequences; a checksum stands for the token ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), read_model(tokenizer_path("word_bpe_49k.json")))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
