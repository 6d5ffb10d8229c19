"""Passages that earlier documents have, against a search over all windows."""

import collections
import hashlib
import os
import random

import pytest

from shopstream.llm.factors import documents_without_earlier_passages, remove_earlier_passages


def _without_earlier(rows, window):
    """Expected (doc_id, n_words, n_removed, kept) of (doc_id, text) rows."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        if doc_id is not None:
            for i in range(len(words) - window + 1):
                key = tuple(words[i:i + window])
                first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            source = first.get(tuple(words[i:i + window]))
            if source is not None and (doc_id is None or source < doc_id):
                gone.update(range(i, i + window))
        yield doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def _documents():
    """Made-up texts that share passages at all distances, with few different words, so that windows recur by chance."""
    rng = random.Random(3)
    passages = [rng.choices("abcdefgh", k=rng.choice([5, 8, 11, 20])) for _ in range(9)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages)[rng.randint(0, 3):] if rng.random() < 0.6 else rng.choices("xyzé", k=rng.randint(1, 9))
        texts.append(rng.choice([" ", "\t", "\x0b", "\n "]).join(words))
    ids = [i % 140 for i in range(len(texts))]
    return list(zip(ids, texts)) + [(None, texts[7]), (None, texts[8]), (None, None), (200, ""), (201, "x " * 400), (202, "x " * 90),
                                    (-3, texts[5]), (3, texts[3]), (203, " " + texts[9] + " ")]


@pytest.mark.parametrize("window, anchor, crowd", [(8, 4, 5000), (8, 4, 2), (6, 5, 5000), (3, 1, 1)])
def test_results_equal_a_search_over_all_windows(spark, window, anchor, crowd):
    rows = _documents()
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id long, text string, mark int, words string").repartition(5)
    got = remove_earlier_passages(docs, window, anchor, crowd).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(_without_earlier(rows, window))


def test_no_documents_no_rows(spark):
    assert remove_earlier_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_over_the_documents_table(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = documents_without_earlier_passages(spark, folder)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in _without_earlier(rows, 50)]
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(want)
    assert any(r[2] for r in want)
