"""Operators with exactly stated results, against brute-force versions on small invented rows."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerocast.llm import decontamination, jaccard_join, line_dedup, sharding, token_files, top_k, url_filters, warc
from aerocast.llm.components import connected_components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, one long text, odd white space, nulls and empty texts."""
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, 150)) for _ in range(6)]
    found = []
    for i in range(120):
        words = base[i % 6].split()
        for at in rng.integers(0, 150, i % 5):
            words[at] = f"new{i}x{at}"
        found.append(" ".join(words) + ("\nShared Line \nend" if i % 3 else ""))
    return [*found, None, "", " \t\n", "one", "One", "É é", "É É", " ".join(rng.choice(WORDS, 30_000)), *found[:4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The columns' names clash with some that the operators add.
    rows = [(i, t, "n", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, kept_text int").repartition(5).cache()


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_jaccard_join_equals_all_pairs(docs, texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        n = min(width, len(w))
        sets.append({tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set())
    reach = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(reach)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    reach[i] = min(reach[i], reach[j])
        if before == reach:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs, width, percent).collect()}
    assert got == {i: (len(s), reach[i]) for i, s in enumerate(sets)}


def test_large_families_are_split_into_groups_without_losing_links(docs):
    rows = docs.select(F.col("doc_id").alias("row"), "doc_id", "text")
    table = jaccard_join.shingle_table(rows, 3, 90).cache()
    small = jaccard_join.link_nodes(rows, table, 3, 90, group_size=5)
    large = jaccard_join.link_nodes(rows, table, 3, 90)
    count = lambda links: {r.a: r.n for r in links.groupBy("a").agg(F.sum("n_links").alias("n")).collect()}
    assert count(small) == count(large) != {}


def test_near_duplicates_with_repeated_and_null_ids(spark):
    # Made-up texts: a and b share no shingle, a2 and b2 are near copies of them.
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    a2, b2 = a + " more", b + " more"
    rows = [(1, a), (1, a), (2, a2), (2, c), (None, a), (None, b), (None, b2), (None, None), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    key = lambda r: tuple(map(str, r))
    found = sorted(map(tuple, jaccard_join.similar_documents(docs).collect()), key=key)
    assert found == sorted([(1, 96, 1, 1), (1, 96, 1, 1), (2, 97, 1, 1), (2, 96, 2, 0), (None, 96, 1, 1), (None, 96, None, 1),
                            (None, 97, None, 1), (None, 0, None, 0), (3, 0, 3, 0), (3, 0, 3, 0)], key=key)
    kept = sorted(map(tuple, jaccard_join.one_of_each_group(docs).collect()), key=key)
    assert len(kept) == 6 and [r for r in kept if r[1] not in (b, b2)] == sorted([(1, a), (2, c), (None, None), (3, ""), (3, "")], key=key)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert jaccard_join.similar_documents(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert sharding.assign_shards(none).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [100, 201]


def test_repeated_lines(docs, texts):
    blanks = " \t\n\x0b\x0c\r"
    keys = [[lower(x.strip(blanks)) for x in (t or "").split("\n")] for t in texts]
    often = {k for ks in keys for k in ks if k and sum(k in other for other in keys) >= 10}
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "node", "kept_text", "n_lines", "n_dropped"]
    got = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in out.collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if k not in often]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_first_occurrence_can_stay(spark):
    rows = [(2, "x\ny"), (1, "a\nX "), (3, "x\nx")]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=2, keep_first=True)
    assert {r.doc_id: r.kept_text for r in out.collect()} == {1: "a\nX ", 2: "y", 3: ""}


def test_benchmark_passages(spark, docs, texts):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    items = [(1, " ".join(texts[0].split()[20:45])), (2, "Omicron, PI rho"), (10, None), (3, "..."), (None, "one"), (1, "é")]
    windows = {}
    for item, t in items:
        w = words(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(item)
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: r for r in found.withColumn("n_hit", decontamination.words_covered(F.col("spans"))).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w, hit, ids = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(w[k:k + n])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(str(x) for x in ids - {None}))
    clean = decontamination.remove_contaminated(docs, spark.createDataFrame(items[1:2], "item_id long, text string"))
    assert clean.columns == docs.columns and 0 < clean.count() < len(texts)


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.integers(-3, 4, 6) / 4).tolist()) for i in range(400)]
    vectors += [(900, None), (901, [float("nan")] * 6), (902, [None, 1.0, 0.0, 0.0, 0.0, 0.0]), (903, [0.5])]
    table = spark.createDataFrame(vectors, "vec_id long, v array<double>").select("vec_id", top_k.whole_components(F.col("v")).alias("vector"))
    got = top_k.top_k(table, table.filter("vec_id % 50 = 0"), 7, query_block=3, candidate_block=90).collect()
    ids = np.array([i for i in range(400)] + [903])
    m = np.array([np.floor(1024 * np.pad(v, (0, 6 - len(v)))) for i, v in vectors if i in set(ids)], dtype=int)
    want = set()
    for q in range(0, 400, 50):
        s = m @ m[q]
        best = [k for k in np.lexsort((ids, -s)) if ids[k] != q][:7]
        want |= {(q, r + 1, int(ids[k]), int(s[k])) for r, k in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_lists_are_read_only_until_outsiders_are_ruled_out():
    rng = np.random.default_rng(9)
    vectors = rng.integers(-100, 100, (2000, 8))
    queries, ids = vectors[:40], np.arange(2000)
    own = ids[:, None] == ids[None, :40]
    keep, read = top_k.SortedLists(vectors).contenders(queries, own, 10)
    scores = np.where(own, -np.inf, vectors @ queries.T)
    assert (keep | (scores < np.sort(scores, axis=0)[-10])).all() and not keep[own].any()
    assert keep.sum(axis=0).max() <= 20 and read.max() < 2000


def test_url_rules_and_aliases(spark):
    rows = [(1, "http://a.org/x"), (2, "http://b.org/"), (3, "https://Sub.Example.com/en/1?q#f"), (4, None), (5, "no scheme"),
            (6, "http://www.example.com/en/"), (7, "http://c.org")]
    html = {1: '<link rel="canonical" href="http://shop.example.com/en/2">', 2: '<meta http-equiv="refresh" content="0; url=http://a.org/x">'}
    pages = spark.createDataFrame([(i, u, html.get(i)) for i, u in rows], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, url_filters.page_links(pages)).collect()}
    assert got == {
        1: ("a.org", "/x", None, "block"), 2: ("b.org", "/", None, "block"), 3: ("sub.example.com", "/en/1", "example.com/en/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        7: ("c.org", "", None, "allow")}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\r\nX: 1", "same é"), (2, None, "same é"), (3, "http://b/", None), (4, "http://c/", ""), (5, "http://d/", "y" * 200_000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    back = warc.read_archives(spark, str(tmp_path / "w"))
    got = {r.record_id: r for r in back.collect()}
    assert {k: r.record_type for k, r in got.items()} == {f"urn:page:{i}": t for i, t in zip(range(1, 6), ["revisit", "response"] * 2 + ["response"])}
    assert got["urn:page:1"].refers_to == "urn:page:2" and got["urn:page:5"].payload == "y" * 200_000
    for i, _, h in rows:
        data = (h or "").encode()
        r = got[f"urn:page:{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert back.filter("record_type = 'revisit' AND target_uri LIKE 'http://a%'").count() == 1


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits, tmp_path):
    from pyarrow import fs

    rng = np.random.default_rng(bits)
    documents = [rng.integers(0, 1 << bits, n).astype("<u4") for n in (3, 0, 700, 64, 1)]
    writer = token_files.TokenFileWriter(fs.LocalFileSystem().open_output_stream(str(tmp_path / "f")), bits, block_ids=64)
    for i, ids in enumerate(documents):
        writer.add(i or None, ids)
    writer.close()
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "f")) as file:
        read = token_files.TokenFile(file)
        assert all((read.document(k) == ids).all() for k, ids in enumerate(documents))
        assert [(i, x.tolist()) for i, x in read.documents(100)] == [(i or None, x.tolist()) for i, x in enumerate(documents)]


def test_token_files_equal_direct_encoding(docs, texts, tokenizer_path):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(tokenizer_path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got, start = {r.doc_id: r for r in token_files.tokenize_documents(docs, tokenizer_path).collect()}, 0
    for i, e in enumerate(encoded):
        ids = np.array([*e.ids, 1], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_remembered_words_equal_direct_encoding(tokenizer_path):
    from tokenizers import Tokenizer

    # Made up for the test: punctuation, case, combining marks and symbols in odd places.
    ends = ["", ".", "...", "'", "'s", "'S", "!?", "\u2026.", ")", "_", "\u0301,", "\0", "\u20ac$", "<|endoftext|>", "<|EndOfText|>."]
    starts = ["Word", "word", "J\u030c", "j\u030c", "\u00c9t\u00e9", "I\u0307", "a1", "x\u00b2", "", "(\u4e2d", "don't", "\u2026"]
    words = [a + b for a in starts for b in ends]
    direct, encoder = Tokenizer.from_file(tokenizer_path), token_files.WordEncoder(tokenizer_path, cached_words=40)
    assert encoder.ignores_case and encoder.splits_punctuation
    for at in range(0, 2 * len(words), 7):
        some = (words * 3)[at:at + 20]
        for text in (" ".join(some), " ".join(w for w in some if "<" not in w)):
            assert encoder.encode(text.encode()).tolist() == direct.encode(text, add_special_tokens=False).ids, text


def test_shards_fit_and_split_only_where_needed(spark, docs):
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(7, "copy" * 50)] * 300, "doc_id long, text string"))
    got = sharding.assign_shards(rows, max_bytes=20_000).collect()
    assert len(got) == rows.count()
    held = {}
    for r in got:
        held.setdefault(r.shard, []).append(r.bytes)
        assert r.shard_bytes <= 20_000 or r.shard_documents == 1
    assert all(sum(v) == next(r.shard_bytes for r in got if r.shard == k) for k, v in held.items())
    # No shard is the beginning of another one, and no two neighbours would fit together.
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for k in names:
        sibling = k[:-1] + ("1" if k[-1] == "0" else "0")
        assert sibling not in held or sum(held[k]) + sum(held[sibling]) > 20_000


def test_large_batches_are_compared_in_pieces():
    texts = ["a" * 600_000, None, "b" * 600_000, "", "c" * 3_000_000, "d", "e" * 10]
    batches = [pa.RecordBatch.from_pydict({"text": t}, pa.schema([("text", pa.string())])) for t in (texts, [], [None])]
    pieces = list(jaccard_join.in_pieces(iter(batches), 0))
    assert [t for p in pieces for t in p.column(0).to_pylist()] == [*texts, None]
    sizes = [[len(t or "") for t in p.column(0).to_pylist()] for p in pieces]
    assert len(pieces) > 3 and all(sum(s) - max(s) <= 1 << 20 for s in sizes)
