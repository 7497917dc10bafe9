"""Sampling, language identification and the whole pipeline, by their stated properties."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from aerocast.llm import language_id, mixing


def test_water_filling_of_targets(spark):
    sizes = spark.createDataFrame([("a", 100, 1.0), ("b", 10, 2.0), (None, 0, 3.0), ("d", 90, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 85.0, "b": 30.0, None: 0.0, "d": 85.0}


def test_mix_meets_targets_and_repeats_itself(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first, again = (mixing.source_mix_job(spark, sf001) for _ in range(2))
    assert first.exceptAll(again).isEmpty() and first.count() == docs.count()
    assert first.filter("taken > 3 * size").isEmpty()
    off = first.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.abs(F.sum("taken") - F.first("target")).alias("off"), F.max("size").alias("largest"))
    assert off.filter("off > largest").isEmpty()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == first.agg(F.sum("taken")).first()[0]


def test_inclusion_levels_fill_the_rest(spark):
    classes = {1: {2: 100, 5: 40, 9: 60}, 2: {3: 50, 10: 500}, 3: {1: 0, 4: 7}}
    rests = {1: 150, 2: 20, 3: 7}
    rows = [(s, rests[s], length, size) for s, sizes in classes.items() for length, size in sizes.items()]
    found = mixing.inclusion_levels(spark.createDataFrame(rows, "source_no long, rest long, length long, size long")).collect()
    assert len(found) == 3
    for r in found:
        expected = sum(min(1.0, r.level * length) * size for length, size in classes[r.source_no].items())
        assert abs(expected - rests[r.source_no]) < 1e-6


def test_longer_documents_are_likelier_in_a_sample(spark):
    # Made-up texts: 3000 short and 3000 long ones, half of whose words the mix takes.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x").alias("source"), F.when(
        F.col("id") < 3000, F.lit("a b")).otherwise(F.repeat(F.lit("word "), F.lit(50))).alias("text"))
    sized = mixing.document_sizes(docs)
    plan = mixing.plan_mix(sized, max_repeats=0.5)
    taken = sized.crossJoin(plan.select("level", "cut", "whole")).groupBy("length").agg(
        F.avg(mixing.copies(F.col("length"), F.col("draw"))).alias("share"), F.first("level").alias("level"))
    rows = taken.collect()
    assert len(rows) == 2 and all(abs(r.share - min(1.0, r.level * r.length)) < 0.04 for r in rows)
    assert max(rows, key=lambda r: r.length).share > 2 * min(rows, key=lambda r: r.length).share


def test_null_sources_and_texts_are_mixed(spark):
    rows = [(1, None, None), (2, "a b", None), (3, "a b c", "x"), (None, "a", "x"), (3, "a b c", "x")]
    out = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert out.columns == ["doc_id", "text", "source"] and out.count() <= 15
    assert mixing.mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.languages_job(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert found.filter("score < 0 OR score > 1 OR lang_pred IS NULL").isEmpty()


def test_rare_languages_are_learned(spark):
    # Made-up texts; 8 of 3008 would hardly ever turn up in a plain sample of 40.
    words = {"en": "the house and water with this", "de": "das haus und wasser mit diesem", "fi": "talo ja vesi tämän kissa yö"}
    rows = [(" ".join(words[lang].split()[(i + k * k) % 6] for k in range(20 + i % 9)), lang)
            for lang, n in (("en", 2000), ("de", 1000), ("fi", 8)) for i in range(n)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs, sample_documents=40)
    assert model.languages == ["de", "en", "fi"]
    assert language_id.identify(docs, model).filter("lang_pred != lang OR score < 0.5").isEmpty()


def test_texts_without_letters_or_labels(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !", "en"), (4, "words", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} == {"und"}
    assert language_id.with_known_language(docs).count() == 4


def test_long_texts_are_read_to_their_end():
    a, b = ("x" * (language_id.PIECE + 5) + end for end in ("", "yz"))
    sizes = [sum(len(g) for g in language_id.gram_features(t)) for t in (a, b)]
    assert sizes == [2 * (len(t) + 2) - 3 for t in (a, b)]


def test_pipeline_ends_in_token_files(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert "TOKENIZER_DIR" in os.environ
    out = corpus_pipeline.run(spark, sf0001)
    rows = out.collect()
    assert 0 < len({r.doc_id for r in rows}) <= docs.count()
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)
