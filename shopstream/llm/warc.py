"""Writing web pages to WARC archives that hold every payload once, and reading them back.

Only the records' headers (id, digest, length) are shuffled to find equal payloads. The first page with a
payload becomes a response record; later ones become revisit records that refer to it and carry no
payload. Reading joins revisits to their responses again.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.common import read_table, stage
from shopstream.session import scratch_path

LEAST_SHARED_BYTES = 100  # smaller payloads are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
ROWS_A_FILE = 5000

RECORD = ("page_id long, record_type string, target_uri string, payload_digest string, refers_to long, "
          "payload binary")


def resolve_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """page_id, digest and refers_to of every page (page_id, payload, digest) whose payload one with a smaller id has, too.

    Repeated rows give one.
    """
    heads = stage(pages.filter(F.octet_length("payload") >= least_bytes).select("page_id", "digest"), "warc-heads")
    originals = heads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")) \
        .filter("n > 1").drop("n")
    return heads.distinct().join(originals, "digest").filter("page_id != refers_to")


def _record() -> F.Column:
    head = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        head("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        head("WARC-Record-ID", urn(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        head("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        head("WARC-Target-URI", uri),
        head("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(head("WARC-Profile", F.lit(PROFILE)), head("WARC-Refers-To", urn(F.col("refers_to")))))
        .otherwise(""),
        head("Content-Type", F.lit("application/http;msgtype=response")),
        head("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to gzipped archives in ``folder``.

    A null html is an empty payload, a null url an empty address. Pages without an id are stored whole.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    records = pages.join(resolve_revisits(pages, least_bytes), ["page_id", "digest"], "left").select(_record().alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip") \
        .option("maxRecordsPerFile", ROWS_A_FILE).text(folder)


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def _records(content: bytes) -> Iterator[tuple]:
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while file.readline():  # the version line
            heads = {}
            while (line := file.readline().decode("utf-8").rstrip("\r\n")):
                name, _, value = line.partition(": ")
                heads[name] = value
            block = file.read(int(heads["Content-Length"]))
            file.read(len(RECORD_END))
            payload = block[block.index(b"\r\n\r\n") + 4:] if heads["WARC-Type"] == "response" else None
            yield (_page(heads["WARC-Record-ID"]), heads["WARC-Type"], heads["WARC-Target-URI"],
                   heads["WARC-Payload-Digest"].removeprefix("sha256:"), _page(heads.get("WARC-Refers-To")), payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in ``folder``: page_id, record_type, target_uri, payload_digest, refers_to, payload (null for revisits)."""
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in _records(content.as_py()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as found in the archives written from the pages table, revisits resolved."""
    folder = scratch_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    found = stage(read_archives(spark, folder).select(
        "page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("n"),
        F.sha2("payload", 256).alias("digest")), "warc-records")
    originals = found.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("n").alias("original_n"), F.col("digest").alias("original_digest"))
    return found.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("n", "original_n").alias("payload_bytes"),
        F.coalesce("digest", "original_digest").alias("payload_digest"), "record_type", "refers_to")
