"""Collocations against a plain count of all phrases."""

import collections
import os
import random
import re

import pytest

from shopstream.llm.collocations import _score, collocations, document_collocations


def _best_phrases(rows, top, least=10, covered=50):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    f = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in f.items():
        n, own = sum(c for p, c in count.items() if len(p) == 1), []
        longer = collections.Counter()
        for p, c in count.items():
            if len(p) == 3 and c >= least:
                for q in (p[:2], p[1:]):
                    longer[q] = max(longer[q], c)
        for p, a in count.items():
            if len(p) > 1 and a >= least and not (len(p) == 2 and longer[p] and 100 * longer[p] >= covered * a):
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(own)[:top])]
    return found


def _texts():
    """Made-up texts: few words, so that phrases recur; some of them always together."""
    rng = random.Random(5)
    vocabulary = ["a", "B", "é", "dd", "e.", "f", "new york city", "new york", "hot dog,", "x\ty", "q\x0b", "\x1c", "UPPER case"] + [f"w{i}" for i in range(30)]
    weights = [9, 9, 9, 5, 5, 5, 3, 1, 3, 3, 1, 1, 2] + [1] * 30
    return [(rng.choice(["en", "en", "fr", None]), " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 80)))) for _ in range(300)]


@pytest.mark.parametrize("top, least, covered", [(5, 10, 50), (40, 10, 50), (2000, 2, 50), (20, 3, 90)])
def test_phrases_equal_a_count_of_all(spark, top, least, covered):
    rows = [*_texts(), ("en", None), ("de", "only rare words"), ("fr", "")]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "lang string, text string, first string, score int").repartition(3)
    got = collocations(docs, top, least, covered)
    assert sorted(map(tuple, got.collect())) == sorted(_best_phrases(rows, top, least, covered))


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_989, 1_000_000_000_039, 999_999_999_989
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(_score("a", "l", "r").alias("s")).first()
    assert row.s == 10**6 * a * a // (left * right)


def test_no_documents_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_over_the_documents_table(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    got = document_collocations(spark, folder)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(_best_phrases(rows, 2000))
