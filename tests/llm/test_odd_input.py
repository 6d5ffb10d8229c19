"""Repeated rows, clashing column names and article parts that look like page furniture."""

import collections
import os

from pyspark.sql import functions as F

import corpus_pipeline
from shopstream.llm import exact, html, quality, repeats, simhash, warc

# Names that the operators use for columns of their own.
INNER = ["_row", "mark", "stats", "kept", "base_failed", "cutoff", "stratum", "n_bytes", "n_removed", "n_spans", "spans", "cut",
         "content", "digest", "code", "keep_id", "first", "n", "name", "found", "step"]


def test_stages_leave_columns_of_any_name_alone(spark):
    plain = lambda i: " ".join(f"word{i}x{j}" for j in range(80))  # made-up texts
    rows = [(i, plain(i), "en") for i in range(6)] + [(6, plain(0), "en"), (7, plain(1) + " end", "en"), (None, plain(2), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.select("*", *(F.concat(F.lit(f"{c} "), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in INNER))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    kept = {}
    for name, stage in {"quality": lambda d: quality.keep_good(d, labels), "exact": exact.drop_copies,
                        "near": simhash.drop_near_duplicates, "repeats": lambda d: repeats.cut_repeats(d, 51)}.items():
        got = stage(docs)
        assert got.columns == docs.columns, name
        found = got.collect()
        assert all(r[c] == f"{c} {-1 if r.doc_id is None else r.doc_id}" for r in found for c in INNER), name
        kept[name] = sorted(-1 if r.doc_id is None else r.doc_id for r in found)
    assert kept == {"quality": [-1, *range(8)], "exact": [0, 1, 2, 3, 4, 5, 7], "near": list(range(6)), "repeats": [-1, *range(8)]}


def test_archives_hold_one_record_for_each_row(spark, tmp_path):
    page = "<p>" + "same " * 50
    rows = [(1, page), (2, page), (2, page), (3, "x"), (3, "y"), (3, page), (3, page), (None, page), (1, page)]
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    got = collections.Counter((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "warc")).collect())
    assert got == {(1, "response", None): 2, (2, "revisit", 1): 2, (3, "response", None): 2, (3, "revisit", 1): 2, (None, "response", None): 1}


def _texts(spark, pages):
    rows = [(i, f"https://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    return {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_article_parts_stay_whatever_they_are_called(spark):
    parts = ("<h2 id='Social_history'>Society</h2><section class='related-work'><p>Earlier papers</p></section>"
             "<table class='search results'><tr><td>Found</td></tr></table>")
    added = "<div class='ad-box'>Buy</div><div id='comments'><p>Nice</p></div>"
    got = _texts(spark, [("a", f"<body><article><h1>T</h1>{parts}{added}</article></body>"), ("b", f"<body><div>{parts}{added}</div></body>")])
    assert got == {0: "T\n\nSociety\n\nEarlier papers\n\nFound", 1: "Society\n\nEarlier papers\n\nFound"}


def test_recurring_parts_without_telling_names_go(spark):
    menu = "<ul><li>Home</li><li>Shop</li></ul>"
    page = "<body><div class='x1'>" + menu + "</div><div><p>Story {0}</p><div>Read our terms</div></div></body>"
    got = _texts(spark, [("site", page.format(i)) for i in range(12)] + [("other", page.format(12))])
    assert [got[i] for i in range(12)] == [f"Story {i}" for i in range(12)]
    assert got[12] == "Home\n\nShop\n\nStory 12\n\nRead our terms"


def test_the_pipeline_returns_sequences_of_whole_documents(spark, data_root):
    got = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert {"doc_id", "start", "length", "sequence_id"} <= set(got.columns) and got.count() > 0
    starts = collections.defaultdict(list)
    for r in got.select("doc_id", "start", "length").collect():
        starts[r.doc_id].append((r.start, r.length))
    for own in starts.values():
        own.sort()
        assert own[0][0] == 0 and all(a[0] + a[1] == b[0] for a, b in zip(own, own[1:]))
