"""Every operator against a plain version in Python, on small tables that each test builds."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shopstream.llm import bpe, exact, html, packing, quality, repeats, scoring, sharding, simhash, warc
from shopstream.llm.common import tokenizer_path

WORDS = "the of and ti onth er.  Sea é the,\tde|## 日本 \n\n a\x0bb it's 12 *** THE".split(" ")


def _texts(n=60, seed=1):
    rng = random.Random(seed)
    found = [" ".join(rng.choices(WORDS, k=rng.choice([0, 3, 12, 40, 300]))) for _ in range(n)]
    return [None, "", " \n ", "x" * 900, "no" + "xyé" * 400, *found, *found[:9], found[3] + " ", found[5].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long, repeated and unnamed texts; extra columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [(None, "no id", None, "x", 1)],
                                 "doc_id long, text string, lang string, digest string, name int").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _operators(docs):
    model = packing.read_model(tokenizer_path("word_bpe_49k.json"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    return [packing.pack_documents(docs, model), sharding.shard_documents(docs), exact.find_copies(docs),
            simhash.near_duplicates(docs), repeats.remove_repeats(docs), quality.judge_documents(docs, labels),
            scoring.score_documents(docs)]


def test_empty_tables_give_empty_results(docs):
    assert [df.count() for df in _operators(docs.limit(0))] == [0] * 7


def test_packing_gives_each_token_once_in_power_of_two_sequences(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = collections.defaultdict(list)
    rows = packing.pack_documents(docs, packing.read_model(path), longest=64).collect()
    for row in rows:
        pieces[row.doc_id].append(row)
    for key, text in texts.items():
        own = sorted(pieces[key], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert all(r.length <= 64 and r.length & (r.length - 1) == 0 for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_shards_fit_their_limit_and_prefixes_do_not_overlap(docs, texts):
    rows = sharding.shard_documents(docs, 1500).collect()
    sizes = collections.Counter()
    for row in rows:
        sizes[row.shard] += row.n_bytes
    assert len(rows) == len(texts)
    assert all(row.shard_bytes == sizes[row.shard] and (row.shard_bytes <= 1500 or row.shard_rows == 1) for row in rows)
    assert not any(a != b and a.startswith(b) for a in sizes for b in sizes)


def test_rows_with_one_id_are_split_too(spark):
    same = spark.range(500).select(F.lit(7).cast("long").alias("doc_id"), F.lit("a" * 100).alias("text"))
    assert all(r.shard_bytes <= 2000 for r in sharding.shard_documents(same, 2000).collect())


@pytest.mark.parametrize("known_words", [0, 5, 1000])
def test_bpe_equals_tiktoken_and_decodes_to_the_text(docs, texts, known_words):
    import tiktoken

    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    coder = tiktoken.Encoding("t", pat_str=bpe.SPLIT_TIKTOKEN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for row in bpe.encode(docs, path, known_words).withColumn("bytes", bpe.decode("token_ids", path)).collect():
        text = texts[row.doc_id]
        assert row.token_ids == coder.encode_ordinary(text) and bytes(row.bytes) == text.encode()


def test_bpe_splits_texts_of_any_character_as_tiktoken_does():
    import regex

    split = regex.compile(bpe.SPLIT_TIKTOKEN).findall
    signs = [chr(c) for c in [*range(0x1C), *range(0x20, 0xD800), *range(0xE000, 0x32000), *range(0xE0000, 0xE0200), 0x10FFFD]]
    for start in range(0, len(signs), 500):
        text = "".join(f"a{c}1{c} {c}{c}'s" for c in signs[start:start + 500])
        assert bpe.split_text(text) == split(text)


def test_bpe_finds_a_union_at_one_place(spark):
    words = [b"ab", b"bc", b"abc", b"ca", b"cab", b"aa", b"bca"]
    tokens = {bytes([b]): b for b in range(256)} | {word: 256 + i for i, word in enumerate(words)}
    table, = spark.range(1).select(bpe.pair_ranks(tokens)).first()
    found = {(union >> 32, place - table.starts[union >> 32]): union & bpe.TOKEN
             for place, union in enumerate(table.unions) if union is not None}
    assert found == {(a, b): tokens[x + y] for x, a in tokens.items() for y, b in tokens.items() if x + y in tokens}


def test_bpe_letters_know_their_unions_inside_a_word_only():
    single, unions = bpe.byte_parts({bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257})
    none = bpe.NO_UNION << 32
    assert bpe._letters([b"ab", b"", b"cab", b"c"], single, unions).to_pylist() == [
        [256 << 32 | 97, none | 98], [], [none | 99, 256 << 32 | 97, none | 98], [none | 99]]


def test_bpe_takes_empty_tables_repeated_rows_and_columns_named_like_its_own(spark):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    rows = [(1, "zqxjk zqxjk", 2, 3, "a")] * 2 + [(None, None, None, None, None), (4, "", 5, 6, "b")]
    docs = spark.createDataFrame(rows, "n int, text string, ids int, letters int, word string")
    assert bpe.encode(docs.limit(0), path).count() == 0
    found = bpe.encode(docs, path, 0).withColumn("bytes", bpe.decode("token_ids", path)).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(rows, key=str)
    assert all(bytes(r.bytes).decode() == (r.text or "") for r in found)


def test_exact_copies_even_when_digests_clash(docs, texts):
    groups = collections.defaultdict(list)
    for key, text in texts.items():
        groups[re.sub("[\x20\x09-\x0D]", "", text)].append((-len(text), key is None, key))
    want = {(key, min(g)[2], len(g)) for g in groups.values() for *_, key in g}
    for digest in (exact.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)):
        assert {(r.doc_id, r.keep_id, r.group_size) for r in exact.find_copies(docs, digest).collect()} == want


def test_the_digest_stream_goes_on_with_later_files(spark, tmp_path):
    feed, table, state = (str(tmp_path / name) for name in ("feed", "table", "state"))
    for ids in ([5, 6], [4, 7]):
        spark.createDataFrame([(i, 3, "d") for i in ids], "doc_id long, n_points int, digest string").write.mode("append").parquet(feed)
        exact.follow_digests(spark.readStream.schema("doc_id long, n_points int, digest string").parquet(feed), table, state)
    assert [tuple(r) for r in exact.current_groups(spark, table).collect()] == [("d", 4, 4)]


def test_simhash_groups_equal_all_pairs(docs, texts):
    def code(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {key: code(text) for key, text in texts.items() if key is not None}
    group = {key: key for key in codes}
    changed = True
    while changed:
        new = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 4) for a in codes}
        changed, group = new != group, new
    got = {r.doc_id: (r.code % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == {key: (codes[key], group[key]) for key in codes}


def test_gray_index_links_clusters_like_all_pairs():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 40, dtype=np.uint64)[rng.integers(0, 40, 2000)]
    for _ in range(6):
        codes = np.where(rng.random(2000) < 0.6, codes ^ (np.uint64(1) << rng.integers(0, 64, 2000).astype(np.uint64)), codes)
    index = simhash.GrayIndex(np.unique(codes), np.zeros(len(np.unique(codes)), np.int64), 4)
    index.links()
    close = np.bitwise_count(index.codes[:, None] ^ index.codes[None]) <= 4
    group, before = np.arange(len(close)), None
    while before is None or (before != group).any():
        before, group = group, np.array([group[row].min() for row in close])
    assert (group == index.root).all()


def test_repeats_equal_a_search_for_every_string(spark):
    rng = random.Random(3)
    parts = ["".join(rng.choice("ab ") for _ in range(60)) for _ in range(8)] + ["ab", "a" * 44, "xyz" * 14]
    rows = [(i, "".join(rng.choice(parts)[:rng.randint(2, 60)] for _ in range(rng.randint(0, 12)))) for i in range(150)]
    rows += [(900, None), (901, ""), (None, "x" * 500)]
    count = collections.Counter(t[i:i + 40] for _, t in rows for i in range(len(t or "") - 39))
    want = set()
    for key, text in rows:
        gone = {j for i in range(len(text or "") - 39) if count[text[i:i + 40]] > 1 for j in range(i, i + 40)}
        want.add((key, "".join(c for j, c in enumerate(text or "") if j not in gone), len(gone),
                  sum(j - 1 not in gone for j in gone)))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40, 20).collect()
    assert {(r.doc_id, bytes(r.kept).decode(), r.n_removed, r.n_spans) for r in got} == want


def test_quality_counts_and_guaranteed_cutoffs(spark, docs, texts):
    for row in docs.select("doc_id", quality.text_stats("text").alias("s")).collect():
        text = texts[row.doc_id]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(windows)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert row.s[:5] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                             len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}))
    exceeding = np.array([40] * 50 + [3] * 150)
    cutoff = quality.lowest_safe_cutoff(exceeding, 5000, 0.005, 0.01)
    assert cutoff == 50 and quality.binomial_tail(3, 5000, 0.005) < 0.01
    assert quality.lowest_safe_cutoff(np.zeros(200), 20, 0.005, 0.01) == quality.STEPS  # too few labels to prove anything


def test_archives_hold_each_payload_once(spark, tmp_path):
    long, tricky = "<p>é</p>" * 30, "WARC/1.1\r\n\r\n" * 20
    rows = [(3, "http://a/", long), (1, "http://b/\r\nX: y", long), (2, None, None), (4, "", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", tricky)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert [k for k, r in got.items() if r.record_type == "revisit"] == [3] and got[3].refers_to == 1 and got[3].payload is None
    for key, _, page in rows:
        assert got[key].payload_digest == hashlib.sha256((page or "").encode()).hexdigest()
        assert key == 3 or bytes(got[key].payload).decode() == (page or "")


def test_page_text_without_roles_and_site_template(spark):
    body = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Top</header><nav><a>Menu</a></nav>"
            "<div><p>Join  our\nlist</p></div><div><h1>Title {0}</h1><p>First &amp; {0}<br>line<p>Second {0} <b>bold</b></div>"
            "<div class='comments'><p>nice</p></div><footer>End</footer></body></html>")
    rows = [(i, "https://Site.example/x", body.format(i)) for i in range(12)] + [(20, None, None), (21, "x", "plain <b>text")]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3\n\nFirst & 3 line\n\nSecond 3 bold" and got[20] == "" and got[21] == "plain text"


def test_scores_of_whole_documents(spark):
    rng = random.Random(2)
    tongues = [["uno", "dos", "tres", "cuatro", "y"], ["ein", "zwei", "drei", "vier", "und"]]
    texts = [" ".join(rng.choices(tongues[i % 2], k=60)) for i in range(600)] + [None, "new words only"]
    rows = scoring.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    tokens = {i: [*(t or "").split(), "\n"] for i, t in enumerate(texts)}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    count = collections.Counter(w for i, t in tokens.items() if i not in held for w in t)
    total = sum(count.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_the_model_learns_from_every_training_document(spark):
    rng = random.Random(4)
    tongues = [["uno", "dos", "tres", "cuatro", "y"], ["ein", "zwei", "drei", "vier", "und"]]
    tenth = [zlib.crc32(str(i).encode()) % 10 for i in range(600)]
    for silent in (1, 9):  # whichever tenth is empty, the others teach the model
        rows = [(i, None if t == silent else " ".join(rng.choices(tongues[i % 2], k=60))) for i, t in enumerate(tenth)]
        found = scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)) \
            .filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
        assert found[0] > found[1]


def test_few_labels_are_enough_to_reject_symbols(spark):
    # Texts made up for the test: plain numbered words, and the same with many symbols.
    plain = lambda i: " ".join(f"word{i}x{j}" for j in range(20))
    rows = [(i, plain(i), "fr", 1) for i in range(300)] + [(i, plain(i), "eo", 1) for i in range(300, 305)]
    rows += [(i, plain(i) + " #$%&|" * 12, lang, 0) for i, lang in enumerate(["fr", "eo", None, "la"], 400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id for r in quality.judge_documents(table.drop("quality"), table).filter("kept").collect()}
    assert kept == set(range(305))


def test_copies_of_an_article_are_no_site_template(spark):
    page = "<script>var page={0}</script><nav>Menu {0}</nav><article><h1>News</h1><p>Printed {1} times</p></article>"
    rows = [(i, "http://a.example/", page.format(i, "many" if i < 15 else i)) for i in range(20)]
    got = {r.page_id: r.text for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "News\n\nPrinted many times"


def test_rows_with_repeated_or_missing_ids_are_dropped_one_by_one(spark):
    own = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(1, own[0]), (2, own[0]), (2, own[1]), (None, own[2]), (None, own[2]), (5, own[3]), (5, own[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted([(1, own[0]), (2, own[1]), (None, own[2]), (5, own[3])], key=str)
    for drop in (exact.drop_copies, simhash.drop_near_duplicates):
        assert sorted(map(tuple, drop(table).collect()), key=str) == want
    assert [r.kept for r in exact.find_copies(table).collect()].count(True) == 4


def test_repeated_passages_of_over_fifty_words_are_cut(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short = words("a", 51), words("b", 50)  # both well below 400 bytes
    rows = [(i, f"{words(f'x{i}y', 30)} {long} {words(f'z{i}y', 9)} {short} é{i}") for i in range(2)]
    got = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {(r.doc_id, r.text) for r in got} == {(i, text.replace(long, "")) for i, text in rows}


def test_tasks_may_get_batches_without_suffixes_of_their_share(spark, monkeypatch):
    levels, none = repeats.SuffixLevels(), np.empty(0, np.int64)
    for prints, suffixes in ((none, none), ([5, 6], [0, 1]), (none, none), ([6], [9])):
        levels.add(np.array(prints, np.uint64), np.array(suffixes, np.int64))
    assert levels.matches().tolist() == [1, 9]
    monkeypatch.setattr(repeats, "TEXTS_A_TASK", 2)  # several tasks share the texts of one name
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = noise(50)
    rows = [(i, f"{noise(30)}{passage}{noise(30)}") for i in range(12)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40, 20).collect()
    assert len(got) == 12 and all(passage not in bytes(r.kept).decode() and r.n_removed >= 50 for r in got)


def test_rows_that_agree_in_all_bits_stay_in_the_result(spark, monkeypatch):
    monkeypatch.setattr(sharding, "HASH_BITS", sharding.KEY_BITS + 2)
    same = spark.range(20).select(F.lit(7).cast("long").alias("doc_id"), F.lit("a" * 100).alias("text"))
    rows = sharding.shard_documents(same, 150).collect()
    sizes = collections.Counter(r.shard for r in rows)
    assert len(rows) == 20 and all(r.shard_rows == sizes[r.shard] for r in rows)
