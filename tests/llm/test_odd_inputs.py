"""Empty tables, clashing column names, and forms of input that real collections have."""

import pytest
from pyspark.sql import functions as F

from aerocast.llm import decontamination, language_id, line_dedup, mixing, top_k, url_filters, warc


def test_archives_can_be_appended_to_and_be_empty(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "one"), (2, "http://b/", "two")], "page_id long, url string, html string")
    folder = str(tmp_path / "w")
    warc.write_archives(pages.limit(0), folder)
    assert warc.read_archives(spark, folder).collect() == []
    for page in (1, 2):
        warc.write_archives(pages.filter(F.col("page_id") == page), folder)
    assert sorted(r.payload for r in warc.read_archives(spark, folder).collect()) == ["one", "two"]


def test_uncompressed_archives_of_other_writers(spark, tmp_path):
    rows = [{"record_id": f"urn:page:{i}", "record_type": "response", "target_uri": f"http://{i}/", "payload": f"é{i}" * 9000} for i in range(5)]
    (tmp_path / "made.warc").write_bytes(b"".join(map(warc.format_record, rows)))
    back = warc.read_archives(spark, str(tmp_path))
    assert {r.record_id: r.payload for r in back.collect()} == {r["record_id"]: r["payload"] for r in rows}
    assert [r.payload for r in back.filter("record_id = 'urn:page:3'").collect()] == [rows[3]["payload"]]


def test_text_of_very_many_lines(spark):
    # Made up for the test: one long text and nine short ones that share its last line.
    text = "\n".join(str(i) for i in range(320_000))
    docs = spark.createDataFrame([(i, text if i == 0 else "319999") for i in range(10)], "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).drop("text", "kept_text").collect()}
    assert got == {0: (320_000, 1)} | {i: (1, 1) for i in range(1, 10)}


@pytest.mark.parametrize("page, target, url", [
    ("http://a.org/x/y?q", "z.html", "http://a.org/x/z.html"), ("http://a.org", "z", "http://a.org/z"), ("https://a.org/x/", "//b.org/c", "https://b.org/c"),
    ("http://a.org/x/y", "/z?a=1&b=../2", "http://a.org/z?a=1&b=../2"), ("http://a.org/x/y/w", "../z/./u", "http://a.org/x/z/u"),
    ("http://a.org/x", "../../z", "http://a.org/z"), ("http://a.org/x?q#f", "?p", "http://a.org/x?p"), ("http://a.org/x", "https://c/", "https://c/"),
    ("http://a.org/x/y", "..", "http://a.org/"),
])
def test_link_targets(spark, page, target, url):
    html = f'<LINK href="{target.replace("&", "&amp;")}" rel=canonical>'
    pages = spark.createDataFrame([(page, html)], "url string, html string")
    assert [tuple(r) for r in url_filters.page_links(pages).collect()] == [(page, url)]


def test_texts_without_letters_have_no_language():
    model = language_id.LanguageModel(["en"], language_id.np.zeros((1 << language_id.FEATURE_BITS, 1)), language_id.np.zeros(1), 1.0)
    assert [model.predict(t)[0] for t in ("½ ²", "Ⅷ", "①", "12 _", "", None, "é")] == ["und"] * 6 + ["en"]


def test_clashing_column_names(spark):
    clash = ["_doc", "_dropped", "_lines", "_kept", "_key", "_lang", "_row", "_w", "_p", "_n", "spans", "items", "hash", "length", "bytes"]
    docs = spark.createDataFrame([(1, "some words here", "s"), (2, "more", "s")], "doc_id long, text string, source string")
    docs = docs.withColumns({c: F.lit(c) for c in clash})
    items = spark.createDataFrame([(1, "more")], "item_id long, text string")
    model = language_id.LanguageModel(["en"], language_id.np.zeros((1 << language_id.FEATURE_BITS, 1)), language_id.np.zeros(1), 1.0)
    for out in (line_dedup.drop_repeated_lines(docs), decontamination.remove_contaminated(docs, items), language_id.identify(docs, model), mixing.mix_documents(docs)):
        assert set(docs.columns) <= set(out.columns)
        assert all(r[c] == c for r in out.collect() for c in clash)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    empty = [decontamination.find_passages(docs, items), decontamination.remove_contaminated(docs, items), language_id.identify(docs, language_id.train(docs)),
             mixing.mix_documents(docs), top_k.top_k(vectors, vectors, 3), url_filters.judge_urls(pages, url_filters.page_links(pages))]
    assert [df.count() for df in empty] == [0] * len(empty)
